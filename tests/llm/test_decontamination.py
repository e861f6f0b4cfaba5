import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from adloom.llm.decontamination import replace_spans, find_contamination
from adloom.llm.kernels.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def benchmark(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def compute_reference_hits(rows, items, window):
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[i : i + window]), set()).add(
                item_id
            )
    result = Counter()
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        result[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return result


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(1, 6), min_size=1, max_size=4),
)
def test_fm_index_matches_brute_force_search(symbols, phrase):
    alphabet, text = np.unique([*symbols, 0], return_inverse=True)
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:].tolist()
    )
    index = FMIndex(text)
    query = [
        alphabet.tolist().index(symbol) if symbol in alphabet else -1
        for symbol in phrase
    ]
    (start,), (count,) = index.search(np.array([query]), np.array([len(phrase)]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_fm_index_handles_text_exceeding_packed_sort_limit():
    text = np.append(np.random.default_rng(0).integers(1, 2000, 2**21), 0)
    index = FMIndex(text)
    (start,), (count,) = index.search(text[None, -6:-1], np.array([5]))
    assert index.locate(np.arange(start, start + count)).tolist() == [len(text) - 6]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 500, "benchmark_bytes": 300}],
    ids=["whole", "in pieces"],
)
def test_hits_match_brute_force(spark, sizes):
    rng = random.Random(6)

    def generate_random_text(num_words):
        return "".join(
            rng.choice(["A", "a", "b", "é", "7"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_random_text(rng.randint(4, 9))) for item_id in range(14)
    ]
    items += [
        items[2],
        (None, generate_random_text(6)),
        (20, None),
        (21, " ?! "),
        (22, "One"),
        (3, generate_text(905, 60_000)[-600:]),
    ]
    rows = [
        *[(doc_id, generate_random_text(rng.randint(0, 40))) for doc_id in range(150)],
        *make_edge_case_documents(),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=5, **sizes
    )
    assert count_row_occurrences(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == compute_reference_hits(rows, items, 5)
    assert_columns_preserved(result_df, "items", "n_hit", "spans")


def test_overlapping_windows_are_replaced_as_one_span(spark):
    rows = [(1, "😀é x: A b, c d e! y a b c"), (2, "z a b"), (3, "c d z"), (4, None)]
    annotated_df = find_contamination(
        documents(spark, rows, 1), benchmark(spark, [(1, "a b c d e")]), window=3
    )
    result_df = annotated_df.withColumn(
        "rest", replace_spans(col("text"), col("spans"), "#")
    )
    assert count_row_occurrences(result_df, "spans", "rest") == Counter(
        [
            (((2, 7, 6, 16), (8, 11, 20, 25)), "😀é x: #! y #"),
            ((), "z a b"),
            ((), "c d z"),
            ((), None),
        ]
    )


def test_handles_empty_inputs(spark):
    unmatched_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert count_row_occurrences(unmatched_df, "n_words", "n_hit") == {(2, 0): 1}
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
