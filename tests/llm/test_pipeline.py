from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

from adloom.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

QUESTION = generate_text(800, 25)
FOOTER = "Subscribe to our made-up newsletter"


def write_inputs(input_dir):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [QUESTION, None]}),
        input_dir / "benchmark.parquet",
    )
    empty_table = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string())]
    ).empty_table()
    pq.write_table(empty_table, input_dir / "documents.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(seed, generate_text(seed, 60 + seed)) for seed in range(100)]
    # Synthetic text, deliberately corrupted to fail the quality filter.
    rows += [
        (100 + seed, " ".join(f"{word}$#@" for word in generate_text(seed, 50).split()))
        for seed in range(15)
    ]
    rows += [
        (200, FOOTER),
        (201, f"{generate_text(201, 50)}\n{FOOTER}"),
        (202, f"{FOOTER}\n{generate_text(202, 50)}"),
    ]
    rows += [
        (300, apply_random_edits(rows[99][1], 1, 2)),
        (301, rows[98][1]),
        (400, f"{generate_text(400, 50)} {QUESTION}"),
    ]
    docs = documents(spark, rows + make_edge_case_documents()).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dir = write_inputs(tmp_path)
    removed_ids_by_stage = {}

    def collect_tracked_ids(df):
        return {
            doc_id
            for (doc_id,) in count_row_occurrences(
                df.filter("doc_id BETWEEN 0 AND 999"), "doc_id"
            )
        }

    for name, stage in STAGES[:-1]:
        output_df = materialize(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes
        assert_columns_preserved(output_df)
        removed_ids_by_stage[name], docs = (
            collect_tracked_ids(docs) - collect_tracked_ids(output_df),
            output_df,
        )
    assert list(removed_ids_by_stage.values()) == [
        set(range(100, 115)),
        {200},
        {300, 301},
        {400},
    ]
    assert count_row_occurrences(docs.filter("doc_id = 201"), "text", "n_chars") == {
        (generate_text(201, 50), len(generate_text(201, 50))): 1
    }
    assert count_row_occurrences(docs.filter("doc_id IS NULL"), "text") == {
        (generate_text(901, 30),): 1,
        (generate_text(902, 30),): 1,
    }
    assert count_row_occurrences(docs.filter("doc_id = 9004"), "text") == {
        (generate_text(903, 40),): 1,
        (generate_text(904, 40),): 1,
    }

    tokenized_df = STAGES[-1][1](spark, docs, input_dir)
    assert count_row_occurrences(
        tokenized_df.filter("round_trips AND n_tokens > 0"), "doc_id"
    ) == count_row_occurrences(docs, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = run(spark, write_inputs(tmp_path))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
        and result.count() == 0
    )


def test_stages_after_quality_filter_preserve_null_and_blank_texts(spark, tmp_path):
    rows = [(None, None), (1, None), (1, None), (2, ""), (3, " \n")]
    docs = documents(spark, rows)
    input_dir = write_inputs(tmp_path)
    for _, stage in STAGES[1:-1]:
        assert count_row_occurrences(
            stage(spark, docs, input_dir), "doc_id", "text"
        ) == Counter(rows)
    tokenized_rows = count_row_occurrences(
        STAGES[-1][1](spark, docs, input_dir), "doc_id", "n_tokens", "round_trips"
    )
    assert tokenized_rows == {
        (None, 0, True): 1,
        (1, 0, True): 2,
        (2, 0, True): 1,
        (3, 2, True): 1,
    }
