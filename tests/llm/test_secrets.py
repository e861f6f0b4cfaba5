"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from adloom.llm.secrets import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    make_edge_case_documents,
)
from tests.support import get_executed_plan, collect_sorted_rows

RANDOM_KEY = "q7ZxK2mVb9LpR4tYw8NcD1sHf6Gj"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def compute_reference_findings(text):
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(findings))


def detect_secret_kinds(spark, texts, **options):
    scanned_df = scan_secrets(documents(spark, list(enumerate(texts))), **options)
    return [
        kinds for _, kinds in collect_sorted_rows(scanned_df, "doc_id", "secrets.kind")
    ]


def test_pattern_findings_match_reference_regexes(spark):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += [
        "short",
        "longer-value",
        "AKIA",
        "AKIAABCDEFGH234",
        "AKIAABCDEFGH2345",
        HEX_KEY,
        HEX_KEY[:31],
        "secret",
    ]
    rng = random.Random(3)
    rows = [(doc_id, "".join(rng.choices(parts, k=25))) for doc_id in range(400)]
    rows += [
        *make_edge_case_documents(),
        (500, "token=secret: abcdefgh"),
        (501, f"😀 {HEX_KEY} " * 3000),
    ]
    findings = count_row_occurrences(
        scan_secrets(documents(spark, rows), classes=()), "doc_id", "secrets"
    )
    assert findings == Counter(
        (doc_id, compute_reference_findings(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_incremental_window_entropy_matches_brute_force(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(4)
    texts = [
        "".join(rng.choices(chars.alphabet[:size], k=rng.randint(20, 90)))
        for size in range(1, 67)
    ]
    entropy_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", max_window_entropy(col("text"), chars)
    )
    expected = [
        max(
            entropy(text[start : start + chars.window])
            for start in range(len(text) - chars.window + 1)
        )
        for text in texts
    ]
    assert [
        max_entropy for _, max_entropy in collect_sorted_rows(entropy_df)
    ] == pytest.approx(expected, abs=1e-7)


def test_detects_high_entropy_substring_despite_padding(spark):
    texts = [
        f"use {RANDOM_KEY} here",
        "A" * 5000 + RANDOM_KEY + "A" * 5000,
        "A1" * 50,
        HEX_KEY[:24].upper(),
    ]
    assert detect_secret_kinds(spark, texts) == [
        ["entropy_base64"],
        ["entropy_base64"],
        [],
        ["entropy_hex"],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_findings(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDogs",
        string.ascii_letters,
        f"{RANDOM_KEY}EXAMPLE",
    ]
    false_positives += ["31415926535897932384626"]
    assert detect_secret_kinds(spark, [*false_positives, "password=example-value"]) == [
        [],
        [],
        [],
        [],
        ["assign"],
    ]
    assert all(detect_secret_kinds(spark, false_positives, allow_list=()))


def test_clean_and_edge_case_rows_have_no_findings(spark):
    result = scan_secrets(documents(spark, make_edge_case_documents()))
    assert count_row_occurrences(result, "secrets") == {
        ((),): len(make_edge_case_documents())
    }
    assert_columns_preserved(result, "secrets")
    assert "Python" not in get_executed_plan(result)
    assert scan_secrets(documents(spark, [])).count() == 0


def test_redaction_merges_overlapping_findings(spark):
    texts = [
        f"é😀 token = '{HEX_KEY}' and {RANDOM_KEY}",
        f"{HEX_KEY} ok",
        "nothing",
        None,
    ]
    scanned_df = scan_secrets(documents(spark, list(enumerate(texts))))
    redacted = collect_sorted_rows(
        scanned_df.select("doc_id", redact(col("text"), col("secrets"), "#"))
    )
    assert [text for _, text in redacted] == ["é😀 #' and #", "# ok", "nothing", None]
