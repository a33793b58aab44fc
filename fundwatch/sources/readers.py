"""Readers that bind delivered files or remote tables to the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwatch.sources.schemas import ALL_TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A source lacks a declared column or delivers it with another type."""


def table_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}.parquet"


def bind(df: DataFrame, spec: TableSpec, cast: bool = False) -> DataFrame:
    """Select the declared columns of ``spec`` from ``df`` in declared order.

    By name, or by position when ``spec.by_position``. With ``cast=False`` a
    column whose type differs from the declaration raises ``SchemaMismatch``;
    with ``cast=True`` (for JDBC, whose drivers widen numeric types) it is cast.
    Only a projection is added, so column pruning and filters still reach the scan.
    """
    fields = df.schema.fields
    if spec.by_position:
        if len(fields) < len(spec.schema.fields):
            raise SchemaMismatch(
                f"{spec.name}: {len(fields)} columns delivered, {len(spec.schema.fields)} declared")
        pairs = list(zip(fields, spec.schema.fields))
    else:
        by_name = {f.name.lower(): f for f in fields}
        missing = [f.name for f in spec.schema.fields if f.name.lower() not in by_name]
        if missing:
            raise SchemaMismatch(f"{spec.name}: missing column(s) {missing}")
        pairs = [(by_name[f.name.lower()], f) for f in spec.schema.fields]
    cols = []
    for got, want in pairs:
        if got.dataType != want.dataType and not cast:
            raise SchemaMismatch(
                f"{spec.name}.{want.name}: delivered {got.dataType.simpleString()}, "
                f"declared {want.dataType.simpleString()}")
        c = F.col(f"`{got.name}`")
        if got.dataType != want.dataType:
            c = c.cast(want.dataType)
        cols.append(c.alias(want.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str | TableSpec) -> DataFrame:
    """Read one Parquet extract under ``root`` and bind it to its declared schema."""
    spec = name if isinstance(name, TableSpec) else ALL_TABLES[name]
    return bind(spark.read.parquet(table_path(root, spec)), spec)


def read_jdbc(spark: SparkSession, url: str, spec: TableSpec, table: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a remote table over JDBC and bind it to ``spec``.

    Give ``partition_column`` with bounds and ``num_partitions`` so the read is
    split into parallel range queries; filters and the projection are pushed
    into the remote SQL by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or spec.name)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return bind(reader.load(), spec, cast=True)


class Tables:
    """Lazy access to the extracts under one root, each read once per instance.

    Reports read their inputs through one instance so that every table they
    deliver comes from the same reading of the sources.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self[name]
        raise AttributeError(name)
