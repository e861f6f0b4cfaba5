"""Detect and redact credentials in text using only built-in Spark functions, without a shuffle.

Known secret formats are matched by regex. Other secrets are detected by entropy: a window slides over each
candidate string, its character counts are updated incrementally, and the candidate is reported if the Shannon
entropy of any window reaches the threshold for its character class.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from adloom.llm.columns import evaluate_once, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Matches of ``pattern`` whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: flag runs of ``alphabet`` where any ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.9,
    ),
)

# Common high-entropy false positives. These suppress entropy findings only, never pattern matches.
ALLOW_LIST = (
    r"^[A-Z]?[a-z/_-]*+$|^[A-Z/_-]*+$",  # single-case words, paths and constants
    r"^(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+[/_-]*+|[/_-])++$",  # identifiers made of words
    r"^[0-9+/_-]++$",  # numbers and dates
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|abcdefghij|0123456789",  # placeholders and sequential characters
)

_SPANS_TYPE = "array<struct<start: int, end: int, value: string>>"
_CUMSUM_BLOCK_SIZE = 256


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    Offsets are zero-based code points with an exclusive end, and a pattern's span covers its full match. Findings
    are sorted by start, then by kind, with patterns before classes. Only findings of different kinds can overlap.

    Each row is scanned in full and independently of ids, duplicate rows and other columns. An existing ``secrets``
    column is replaced. Null or empty text has no findings, and empty input returns an empty result.
    """
    text = text_or_empty()
    findings = [
        (pattern.kind, _find_pattern_spans(text, pattern)) for pattern in patterns
    ]
    findings += [
        (char_class.kind, _find_high_entropy_spans(text, char_class, allow_list))
        for char_class in classes
    ]

    def label_spans(rank: int, kind: str, spans: Column) -> Column:
        label = lit(rank).alias("rank"), lit(kind).alias("kind")
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), *label, span["end"].alias("end")
            ),
        )

    sorted_spans = sort_array(
        concat(
            *[
                label_spans(rank, kind, spans)
                for rank, (kind, spans) in enumerate(findings)
            ]
        )
    )
    fields = ("kind", "start", "end")
    return docs.withColumn(
        "secrets",
        transform(
            sorted_spans, lambda span: struct(*[span[f].alias(f) for f in fields])
        ),
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping or adjacent findings with a single ``mask``. Null text stays null."""

    def build_events(field: str, delta: int) -> Column:
        return transform(
            secrets,
            lambda span: struct(span[field].alias("at"), lit(delta).alias("change")),
        )

    def merge_spans(events: Column) -> Column:
        """Return the start and end offsets of the merged findings, with 0 prepended and the text length appended."""
        depths = _running_totals(events["change"])
        offsets = zip_with(
            events,
            depths,
            lambda e, depth: when((depth == 0) | (depth == e["change"]), e["at"]),
        )
        return concat(array(lit(0)), array_compact(offsets), array(length(text)))

    def apply_mask(inputs: Column) -> Column:
        chars, bounds = inputs["chars"], inputs["cuts"]
        gap_indices = sequence(lit(0), size(bounds) - 2, lit(2))
        segments = transform(
            gap_indices,
            lambda i: array_join(
                F.slice(chars, bounds[i] + 1, bounds[i + 1] - bounds[i]), ""
            ),
        )
        return array_join(segments, mask)

    bounds = evaluate_once(
        sort_array(concat(build_events("start", -1), build_events("end", 1))),
        merge_spans,
    )
    masked = evaluate_once(
        struct(split(text, "").alias("chars"), bounds.alias("cuts")), apply_mask
    )
    return when(size(secrets) > 0, masked).otherwise(text)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy in bits per character. The candidate must be at least one window long.

    A window of w characters with counts c has entropy log2(w) - sum(c * log2(c)) / w. Each step updates two terms
    of the sum, which is stored in fixed point (scale 1e9) so rounding error cannot accumulate on long candidates.
    """
    scale = 10**9
    terms = [
        round(scale * count * math.log2(count or 1))
        for count in range(char_class.window + 1)
    ]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<bigint>"
    )
    initial_state = struct(
        array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
        lit(0).cast("long").alias("total"),
        lit(terms[-1]).cast("long").alias("lowest"),
    )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[index]
            outgoing = get(symbols, index - char_class.window)
            outgoing_delta = coalesce(
                get(term_deltas, get(counts, outgoing) - 1), lit(0)
            )
            total = state["total"] + term_deltas[counts[incoming]] - outgoing_delta

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    when(symbol == incoming, count + 1)
                    .when(symbol == outgoing, count - 1)
                    .otherwise(count)
                )

            next_state = struct(
                transform(counts, update_count).alias("counts"),
                total.alias("total"),
                least(
                    state["lowest"], when(index >= char_class.window - 1, total)
                ).alias("lowest"),
            )
            return when(incoming == outgoing, state).otherwise(next_state)

        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbols = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    return math.log2(char_class.window) - evaluate_once(symbols, find_min_total) / (
        scale * char_class.window
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(span: Column) -> Column:
        return (
            length(regexp_extract(span["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    spans = _find_regex_matches(text, rule.pattern)
    return F.filter(spans, meets_min_length) if rule.min_length else spans


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(span: Column) -> Column:
        is_allowed = span["value"].rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        return when(is_allowed, False).otherwise(
            max_window_entropy(span["value"], char_class) >= char_class.min_bits
        )

    char_regex = f"[{re.escape(char_class.alphabet)}]"
    return F.filter(
        _find_regex_matches(
            text, f"(?<!{char_regex}){char_regex}{{{char_class.window},}}"
        ),
        is_secret,
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, deriving offsets from cumulative match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _running_totals(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            ends, matches, lambda end, value: struct(end - length(value), end, value)
        )
        return when(size(matches) > 0, spans.cast(_SPANS_TYPE)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _running_totals(numbers: Column) -> Column:
    """Return cumulative sums of a non-empty array, computed in blocks because each append copies the array."""

    def prefix_sum(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_CUMSUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _CUMSUM_BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = prefix_sum(
            transform(
                blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
            ),
            lit(0),
        )
        sums = zip_with(blocks, F.slice(offsets, 1, size(blocks)), prefix_sum)
        return flatten(
            transform(sums, lambda block: F.slice(block, 2, _CUMSUM_BLOCK_SIZE))
        )

    return evaluate_once(evaluate_once(numbers, split_into_blocks), accumulate_blocks)
