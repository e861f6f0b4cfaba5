"""Read and write file-based, catalog and database tables, applying declared schemas on load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from adloom.functions.columns import SchemaError, named, require_columns
from adloom.functions.times import from_epoch_micros
from adloom.session import run_concurrently
from adloom.sources.schemas import SCHEMAS, Schema


@dataclass(frozen=True)
class Table:
    """A table identified by a catalog ``name``, a ``path`` or data source ``options``."""

    path: str | None = None
    name: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def jdbc(cls, url: str, table: str, **options: str) -> Table:
        """Return a JDBC table reference. Pass Spark's ``partitionColumn`` options to read a large table in parallel."""
        return cls(format="jdbc", options={"url": url, "dbtable": table, **options})

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**self.options)
        return (
            reader.table(self.name)
            if self.name
            else reader.format(self.format).load(self.path)
        )

    def write(self, df: DataFrame, mode: str) -> None:
        """Write ``df`` with the given Spark save mode, creating the table if needed."""
        writer = df.write.format(self.format).options(**self.options).mode(mode)
        if self.name:
            (writer.option("path", self.path) if self.path else writer).saveAsTable(
                self.name
            )
        else:
            writer.save(self.path)


# A job's inputs: a directory containing NAME.parquet for each table, or a mapping from name to Table.
Source = str | Mapping[str, Table]


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to the types declared in ``schema``. Values that cannot be cast become null.

    Undeclared columns are preserved, so a log with several hundred of them can be exported in full.
    """

    def cast_to_declared_type(name: str, dtype: str) -> Column:
        # Casting a zoned timestamp directly would give wall-clock time in the session time zone instead of UTC.
        value = (
            from_epoch_micros(unix_micros(name)) if dtype == "timestamp" else col(name)
        )
        return value.try_cast(schema[name])

    casts = {
        name: cast_to_declared_type(name, dtype)
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def require_schema(df: DataFrame, schema: Schema, label: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column in ``schema`` with exactly the declared type."""
    require_columns(df, schema, label)
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{name} is {dtypes[name]}, not {dtype}"
        for name, dtype in schema.items()
        if dtypes[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"{label} has wrong types: {'; '.join(mismatches)}")


def read_table(
    spark: SparkSession,
    table: Table,
    columns: Sequence[str] = (),
    predicate: Column | str | None = None,
) -> DataFrame:
    """Read a table with an optional projection and predicate, which Spark pushes down to the source."""
    df = table.read(spark)
    if predicate is not None:
        df = df.filter(predicate)
    return df.select(*columns) if columns else df


def locate(source: Source, name: str) -> Table:
    return (
        source[name]
        if isinstance(source, Mapping)
        else Table(f"{source}/{name}.parquet")
    )


def load(
    spark: SparkSession, source: Source, name: str, allow_missing: bool = False
) -> DataFrame:
    """Read an input table and cast it to its declared schema.

    Missing columns raise an error unless ``allow_missing`` is set. Passing the schema to the reader instead
    would silently fill them with nulls, and an all-null do-not-track flag would leave every row unmasked.
    """
    df = locate(source, name).read(spark)
    schema = SCHEMAS.get(name, {})
    if not allow_missing:
        require_columns(df, schema, name)
    return conform(df, schema)


def load_all(
    spark: SparkSession,
    source: Source,
    names: Iterable[str],
    allow_missing: bool = False,
) -> dict[str, DataFrame]:
    """Load several tables, listing their files concurrently."""
    names = list(dict.fromkeys(names))
    loaders = [partial(load, spark, source, name, allow_missing) for name in names]
    return dict(zip(names, run_concurrently(spark, *loaders)))


def reads_at_most(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the inputs of ``df`` total at most ``max_bytes``. An input of unknown size exceeds the limit."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return all(total_bytes <= max_bytes for total_bytes in accumulate(sizes))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a single table, and so adds no partitioning of its own."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan.children().isEmpty()


def is_partitioned_by(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether ``df`` is a plain scan of files partitioned by exactly ``columns``, with those columns unmodified."""
    if not is_plain_scan(df):
        return False
    plan = df.select(*columns)._jdf.queryExecution().analyzed()
    leaf = plan.collectLeaves().head()
    if (
        leaf.nodeName() != "LogicalRelation"
        or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return False
    partition_columns = leaf.relation().partitionSchema().fieldNames()
    return set(partition_columns) == set(columns) and plan.outputSet().subsetOf(
        leaf.outputSet()
    )


def read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of ``df``. The table may be partitioned or empty."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def rebuild_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back for downstream steps."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_with_matching_schema(df, path)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(0)
        .limit(0)
        .select(*[lit(None).cast(dtype).alias(name) for name, dtype in schema.items()])
    )
