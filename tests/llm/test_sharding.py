import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, octet_length

from adloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    make_edge_case_documents,
)
from tests.support import get_executed_plan


def run_shard_assignment(spark, rows, num_shards, partitions=3):
    docs = documents(spark, rows, partitions)
    return assign_shards(
        docs, num_shards, col("text"), col("doc_id"), octet_length("text")
    )


def group_by_shard(df):
    shards = defaultdict(list)
    for shard, slot, doc_id, text in count_row_occurrences(
        df, "shard", "slot", "doc_id", "text"
    ).elements():
        shards[shard].append((slot, doc_id, text))
    for records in shards.values():
        assert sorted(slot for slot, _, _ in records) == list(range(len(records)))
    return shards


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(2)
    texts = [f"{i}" + "x" * rng.randrange(200) for i in range(6000)]
    return list(enumerate([*texts, *texts[:500], *["hot" * 30] * 3300]))


def test_shards_are_balanced_despite_hot_key(spark, skewed):
    shards = group_by_shard(run_shard_assignment(spark, skewed, 7))
    sizes = [sum(len(text) for _, _, text in shards[shard]) for shard in range(7)]
    assert max(sizes) <= 1.01 * sum(sizes) / 7 and min(sizes) >= 0.99 * sum(sizes) / 7
    shard_count_by_text = Counter(
        text for records in shards.values() for text in {text for _, _, text in records}
    )
    assert {text for text, count in shard_count_by_text.items() if count > 1} == {
        "hot" * 30
    }


def test_shard_layout_is_independent_of_input_order(spark, skewed):
    forward_df = run_shard_assignment(spark, skewed[::5], 4, partitions=1)
    reversed_df = run_shard_assignment(spark, skewed[::5][::-1], 4, partitions=5)
    assert count_row_occurrences(
        forward_df, "doc_id", "shard", "slot"
    ) == count_row_occurrences(reversed_df, "doc_id", "shard", "slot")


def test_edge_case_rows_are_assigned_exactly_once(spark):
    result = run_shard_assignment(spark, make_edge_case_documents(), 24)
    shards = group_by_shard(result)
    assert set(shards) <= set(range(24))
    assert Counter(
        record[1:] for records in shards.values() for record in records
    ) == Counter(make_edge_case_documents())
    assert_columns_preserved(result, "shard", "slot")
    assert "Python" not in get_executed_plan(result)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    result = run_shard_assignment(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)], 3
    ).select("doc_id", "slot", "shard")
    write_shards(result, str(tmp_path / "out"))
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert count_row_occurrences(
        spark.read.parquet(str(tmp_path / "out")), *result.columns
    ) == count_row_occurrences(result, *result.columns)


def test_empty_input_returns_no_rows(spark):
    assert run_shard_assignment(spark, [], 24).count() == 0
