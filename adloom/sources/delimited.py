"""Read and write the CSV and pipe-delimited files exchanged with clients and partners."""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, to_csv
from pyspark.sql.types import StructType

from adloom.functions.columns import named, require_columns
from adloom.functions.text import is_present
from adloom.operators.joins import restrict_to_keys
from adloom.session import task_count, temporary_defaults
from adloom.sources.assembly import assemble_files
from adloom.sources.files import list_names, mounted_path
from adloom.sources.folders import write_new_partition_folders
from adloom.sources.partitions import partition_writer
from adloom.sources.scratch import scratch_scope

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and an empty string as "".
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n"}
# The default nullValue would also parse "" as null, so use the Unicode noncharacter U+FFFF as a sentinel.
_READ_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "multiLine": "true",
    "nullValue": "\uffff",
}
_BYTE_ORDER_MARK = "\ufeff"


def write_csv_folders(df: DataFrame, root: str, by: Sequence[str]) -> None:
    """Write CSV part files with headers, partitioned on ``by``, overwriting only the affected partitions.

    Unless ``df`` is clustered by those columns, every task writes a file to every partition. On a mounted
    file system, tasks write new partitions directly. Any remaining partitions fall back to Spark's writer,
    which reads ``df`` again, so it should be materialized.
    """
    spark = df.sparkSession
    with scratch_scope():
        if local_root := mounted_path(spark, root):
            header_df = spark.range(0, 1, 1, 1).select(
                *[lit(name) for name in df.columns if name not in by]
            )
            header = _lines(header_df).first().line.encode()
            skipped_partitions = write_new_partition_folders(
                _lines(df, by), local_root, len(by), header, ".csv"
            ).toDF("_subfolder")
            if skipped_partitions.isEmpty():
                return
            df = restrict_to_keys(
                df.withColumn("_subfolder", _subfolder(by)),
                skipped_partitions,
                nulls_match=True,
            )
            df = df.drop("_subfolder")
        partition_writer(df, by).options(**_WRITE_OPTIONS, header="true").csv(root)


def write_parts(
    df: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    sep: str = ",",
    compression: str = "none",
) -> None:
    """Overwrite all of ``folder`` with delimited part files, each with a header, partitioned on ``by``."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
    )
    writer.options(
        **_WRITE_OPTIONS, header="true", sep=sep, compression=compression
    ).csv(folder)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str | None, sep: str = ","
) -> DataFrame:
    """Read files written by this module, preserving values exactly. Without a schema, columns are read as strings."""
    # By default, Spark's partition discovery launches one listing task per subfolder.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        )
    }
    with temporary_defaults(spark, discovery_settings):
        return spark.read.options(**_READ_OPTIONS, sep=sep, lineSep="\n").csv(
            path, schema
        )


def write_csv(
    df: DataFrame, path: str, default_name: str = "report.csv", bom: bool = False
) -> str:
    """Write ``df`` to a single CSV file, preserving row order, and return its path.

    If ``path`` ends in ``/``, it is treated as a folder and ``default_name`` is appended. With ``bom``, the
    file starts with a byte-order mark so that spreadsheet applications detect UTF-8.
    """
    folder = posixpath.dirname(path) or "."
    name = posixpath.basename(path) or default_name
    _write_whole_files(df, folder, name, sep=",", bom=bom)
    return posixpath.join(folder, name)


def write_psv_gz(df: DataFrame, folder: str, name: str, per: str | None = None) -> None:
    """Write ``NAME.psv.gz``, a single gzipped pipe-delimited file with a header, overwriting any existing file.

    If ``per`` names an integer partition column, one file per value is written to the subfolder
    ``per=VALUE`` and the column is omitted from the output. ``df`` should then be clustered by that column.
    """
    _write_whole_files(df, folder, f"{name}.psv.gz", sep="|", per=per)


def read_crosswalk(
    spark: SparkSession, folder: str, person_column: str, partner_column: str
) -> DataFrame:
    """Read the distinct, non-empty ``person_id`` and ``partner_id`` pairs from a partner's drop folder.

    The folder must contain exactly one ``.gz`` file; with more, it is ambiguous which one is current.
    """
    file_names = [name for name in list_names(spark, folder) if name.endswith(".gz")]
    if len(file_names) != 1:
        raise ValueError(
            f"expected exactly one .gz file in {folder}, found {len(file_names)}"
        )
    df = spark.read.options(**_READ_OPTIONS, sep="|").csv(f"{folder}/{file_names[0]}")
    require_columns(df, [person_column, partner_column], file_names[0])
    return (
        df.select(
            named(person_column).alias("person_id"),
            named(partner_column).alias("partner_id"),
        )
        .filter(is_present("person_id") & is_present("partner_id"))
        .distinct()
    )


def _subfolder(by: Sequence[str]) -> Column:
    return concat(
        lit(""), *[concat(lit(f"/{name}="), named(name).cast("string")) for name in by]
    )


def _lines(df: DataFrame, by: Sequence[str] = (), sep: str = ",") -> DataFrame:
    """Serialize each row to a ``line`` in Spark's CSV format with its ``subfolder``, sorted on ``by`` within partitions."""
    value_columns = [named(name) for name in df.columns if name not in by]
    if len(value_columns) == 1:
        # A null in the only column produces a blank line, which Spark's writer skips and to_csv fails on.
        df = df.filter(value_columns[0].isNotNull())
    line = concat(
        to_csv(struct(*value_columns), {**_WRITE_OPTIONS, "sep": sep}), lit("\n")
    )
    sorted_df = df.sortWithinPartitions(*map(named, by)) if by else df
    return sorted_df.select(_subfolder(by).alias("subfolder"), line.alias("line"))


def _write_whole_files(
    df: DataFrame,
    folder: str,
    name: str,
    sep: str,
    bom: bool = False,
    per: str | None = None,
) -> None:
    header_buffer = io.StringIO()
    csv.writer(header_buffer, delimiter=sep, lineterminator="\n").writerow(
        c for c in df.columns if c != per
    )
    header = ((_BYTE_ORDER_MARK if bom else "") + header_buffer.getvalue()).encode()
    assemble_files(
        _lines(df, [per] if per else [], sep), folder, name, header, single=not per
    )
