"""Validate reports on the sample tables against SQL or Python reference implementations."""

import hashlib
import struct
import zlib
from collections import Counter
from fractions import Fraction

import duckdb
import pyarrow.parquet as pq
import pytest

from adloom.llm import reports
from adloom.llm.bpe import read_vocabulary
from adloom.llm.sql import load_statement
from tests.llm.corpus import count_row_occurrences, compute_shingle_components
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_embedding_dedup import deduplicate_brute_force
from tests.llm.test_lm_scoring import COLUMNS, ReferenceModel
from tests.llm.test_secrets import compute_reference_findings
from tests.support import assert_same_table, collect_sorted_rows


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def read_table_rows(input_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample):
    return read_table_rows(sample, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "report",
    [reports.repeated_lines, reports.benchmark_overlap, reports.archive_round_trip],
)
def test_report_matches_reference_sql(spark, sample, report):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        assert_same_table(
            report(spark, sample).toArrow(),
            connection.sql(load_statement(report.__name__)).to_arrow_table(),
        )


def test_token_round_trip(spark, sample, texts):
    encode = build_tiktoken_encoding(
        read_vocabulary(reports.default_rank_file())
    ).encode_ordinary
    encoded = [(doc_id, encode(text), sha256(text.encode())) for doc_id, text in texts]
    expected = [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), digest)
        for doc_id, ids, digest in encoded
    ]
    assert collect_sorted_rows(reports.token_round_trip(spark, sample)) == sorted(
        expected
    )


def test_shingle_components(spark, sample, texts):
    result = count_row_occurrences(
        reports.shingle_components(spark, sample),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert result == compute_shingle_components(texts, 3, Fraction(9, 10))


def test_embedding_near_duplicates(spark, sample):
    result = reports.embedding_near_duplicates(spark, sample)
    assert count_row_occurrences(result, *result.columns) == deduplicate_brute_force(
        read_table_rows(sample, "embeddings", "vec_id", "embedding", "label")
    )


def test_language_model_scores(spark, sample, texts):
    flagged_rows = sorted(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text in texts
    )
    model = ReferenceModel(
        [text for _, held_out, text in flagged_rows if not held_out], 3
    )
    result = collect_sorted_rows(reports.language_model_scores(spark, sample), *COLUMNS)
    for row, expected in zip(
        result, (model.row(*row) for row in flagged_rows), strict=True
    ):
        assert row[:5] == expected[:5] and row[5] == pytest.approx(expected[5])
        assert row[6] == pytest.approx(expected[6], rel=1e-3)


def test_secret_findings(spark, sample, texts):
    def build_expected_row(doc_id, text):
        findings = compute_reference_findings(text)
        kind_counts = Counter(kind for kind, _, _ in findings)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized.encode()),
        )

    result = collect_sorted_rows(reports.secret_findings(spark, sample))
    assert [row[:5] for row in result] == sorted(
        build_expected_row(*row) for row in texts
    )
    assert all(bool(row[5]) == any(row[1:4]) for row in result)


def test_shard_layout(spark, sample, texts):
    result = collect_sorted_rows(reports.shard_layout(spark, sample))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts
    ]
    assert [row[:4] for row in result] == sorted(expected)
    sizes = [sum(row[1] for row in result if row[4] == shard) for shard in range(24)]
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row[1] for row in result
    )


def test_quality_scores(spark, sample):
    predictions = dict(
        collect_sorted_rows(reports.quality_scores(spark, sample), "doc_id", "keep")
    )
    labels = read_table_rows(sample, "labels", "doc_id", "quality")
    assert sum(
        predictions[doc_id] != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
