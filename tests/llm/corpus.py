"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "an be ción de é en er ge ing la ment ñ on ou que re sch st th tion ü ver".split()
)
_FUNCTION_WORDS = "the of and a to in is it".split()
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _fields _findings _found _lines _position _range _verdict _kept_2 block component count decoded digest group
    items keep key n_dropped n_hit node original payload position quality range secrets shard size slot spans
    text_hash token_ids wanted
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences. Texts from different seeds share words but rarely phrases."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(word.capitalize() if i % 11 == 0 else word + "." * (i % 11 == 10))
    return " ".join(words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual characters, and very long texts."""
    return [
        (None, None),
        (None, generate_text(901, 30)),
        (None, generate_text(902, 30)),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, generate_text(903, 40)),
        (9004, generate_text(903, 40)),
        (9004, generate_text(904, 40)),
        (9005, "one"),
        (9006, "ONE"),
        (9007, "nul\x00inside İstanbul ÀÉ àé 漢字 😀 \x1c\x85 K"),
        (9008, "x" * 200_000),
        (9009, "x" * 199_999 + "y"),
        (-(2**63), generate_text(905, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns whose names conflict with the operators' columns."""
    return add_conflicting_columns(
        make_dataframe(spark, {"doc_id": "bigint", "text": "string"}, rows).repartition(
            num_partitions
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def assert_columns_preserved(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that the conflicting columns are present and unchanged, except for the operator's output columns."""
    preserved_df = result_df.select(
        *[
            f"`{name}`"
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
            if name not in output_columns
        ]
    )
    assert set(preserved_df.first()) == {"mine"}


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            return tuple(value.values())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    return Counter(
        tuple(map(to_hashable, row.values()))
        for row in df.select(*columns).toArrow().to_pylist()
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> tuple[list[set[int]], list[int]]:
    """Return each node's connected component and degree by comparing all pairs."""
    components = [{node} for node in range(num_nodes)]
    degrees = [0] * num_nodes
    for a, b in combinations(range(num_nodes), 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return components, degrees


def get_min_id(rows: Sequence[tuple], component: set[int]) -> int | None:
    return min(
        (rows[node][0] for node in component if rows[node][0] is not None), default=None
    )


def compute_shingle_components(
    rows: Sequence[tuple], shingle_size: int, threshold: Fraction
) -> Counter:
    """Cluster rows by Jaccard similarity and return a Counter of (ID, shingle count, component ID) tuples."""
    word_lists = [tokenize_words(text) for _, text in rows]
    shingle_sets = [
        (
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(len(w) - shingle_size + 1, 1))
            }
            if w
            else set()
        )
        for w in word_lists
    ]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components, _ = find_connected_components(len(rows), is_similar)
    return Counter(
        (row[0], len(shingles), get_min_id(rows, component))
        for row, shingles, component in zip(rows, shingle_sets, components)
    )
