"""Tests for writing CSV part files partitioned by account."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from adloom.sources import delimited
from adloom.sources.delimited import read_delimited, write_csv_folders, write_parts
from adloom.sources.folders import _commit_staged_parts
from tests.support import make_dataframe, collect_sorted_rows, settings
from tests.test_sources import ESCAPING_TEST_STRINGS


def read_csv_contents(root):
    return sorted(
        (str(file.parent.relative_to(root)), file.read_bytes())
        for file in root.rglob("*.csv")
    )


@pytest.mark.parametrize(
    "others", [[], ["1e-7D AS `a.b`", "TIMESTAMP_NTZ '2025-09-07 00:30:00' AS time"]]
)
def test_direct_writes_to_new_partitions_match_spark_writer_bytes(
    spark, tmp_path, others
):
    rows = [(index % 3 - 1, text) for index, text in enumerate(ESCAPING_TEST_STRINGS)]
    df = (
        make_dataframe(spark, {"account": "bigint", "text, quoted": "string"}, rows)
        .coalesce(1)
        .selectExpr("*", *others)
    )
    write_parts(df, f"{tmp_path}/expected", ["account"])
    small_batch_conf = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    with small_batch_conf, mock.patch.object(
        delimited, "partition_writer"
    ) as mock_partition_writer:
        write_csv_folders(df, f"{tmp_path}/new 100%", ["account"])
    mock_partition_writer.assert_not_called()
    assert read_csv_contents(tmp_path / "new 100%") == read_csv_contents(
        tmp_path / "expected"
    )
    assert sorted(path.name for path in (tmp_path / "new 100%").iterdir()) == [
        "account=-1",
        "account=0",
        "account=1",
    ]


def test_existing_partitions_are_overwritten_and_special_characters_are_escaped(
    spark, tmp_path
):
    existing_df = spark.range(0, 8, 1, 4).selectExpr(
        "id", "IF(id = 0, 'kept', 'again') AS account"
    )
    write_csv_folders(existing_df, str(tmp_path), ["account"])
    rows = [(10, "again"), (11, "new"), (12, "../a=b"), (13, None)]
    write_csv_folders(
        make_dataframe(spark, {"id": "bigint", "account": "string"}, rows),
        str(tmp_path),
        ["account"],
    )
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), "id bigint, account string")
    ) == [(0, "kept"), *rows]


def test_failed_write_leaves_no_partitions(spark, tmp_path):
    df = spark.range(0, 8, 1, 1).selectExpr(
        "id AS account", "IF(id = 7, raise_error('stopped'), id) AS value", "id"
    )
    with pytest.raises(Exception, match="stopped"):
        write_csv_folders(df, str(tmp_path), ["account"])
    assert list(tmp_path.glob("account=*")) == []


def test_corrupt_part_file_fails_checksum_on_read(spark, tmp_path):
    write_csv_folders(
        spark.range(0, 20_000, 1, 1).withColumn("account", lit(1)),
        str(tmp_path),
        ["account"],
    )
    assert read_delimited(spark, str(tmp_path), "id bigint").count() == 20_000
    (part_file,) = tmp_path.rglob("*.csv")
    # Simulate file corruption.
    part_file.write_bytes(part_file.read_bytes().replace(b"19999", b"19990"))
    with pytest.raises(Exception, match="Checksum"):
        read_delimited(spark, str(tmp_path), "id bigint").count()


def test_commit_resumes_after_interruption_and_is_idempotent(tmp_path):
    staging_dirs = [tmp_path / name for name in "abc"]
    partition_dir = tmp_path / "account=1/day=2"
    original_rename = Path.rename
    for staging_dir in staging_dirs:
        staging_dir.mkdir()
        (staging_dir / f"{staging_dir.name}.csv").touch()

    def rename_or_raise(path, target):
        if path.name == "c.csv":
            raise InterruptedError
        return original_rename(path, target)

    with mock.patch.object(Path, "rename", rename_or_raise), pytest.raises(
        InterruptedError
    ):
        _commit_staged_parts(staging_dirs, partition_dir)
    assert not partition_dir.exists()
    for _ in range(2):
        _commit_staged_parts(staging_dirs, partition_dir)
    assert sorted(file.name for file in partition_dir.iterdir()) == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]


def test_writes_partitions_to_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.folders.link./archive", tmp_path.as_uri()
    )
    write_csv_folders(
        spark.range(2).selectExpr("id", "id AS account"),
        "viewfs://folders/archive/csv",
        ["account"],
    )
    assert read_csv_contents(tmp_path / "csv") == [
        ("account=0", b"id\n0\n"),
        ("account=1", b"id\n1\n"),
    ]
