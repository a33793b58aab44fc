"""Pledged assets allotted to the collateral that each client has to provide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwatch.session import checkpoint_dir


def _in_chunks(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` in the order of ``keys`` over all partitions, with each row's partition as ``chunk``.

    A client with very many rows spans several chunks, so no task has to hold all of them.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*keys).withColumn("chunk", F.spark_partition_id()).checkpoint()


def _ends(df: DataFrame, order: list[str], amount: str) -> DataFrame:
    """``df`` (client_id, ...) with ``end``, the client's running total of ``amount`` in ``order``."""
    rows = _in_chunks(df, ["client_id", *order])
    inside = F.sum(amount).over(Window.partitionBy("client_id", "chunk").orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("client_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("client_id", "chunk").agg(F.sum(amount).alias("n")).select(
        "client_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.withColumn("inside", inside).join(before, ["client_id", "chunk"]).withColumn(
        "end", (F.col("inside") + F.col("before")).cast("decimal(30,2)"))


def collateral_allotment(required: DataFrame, pledged: DataFrame) -> DataFrame:
    """(client_id, requirement_id, asset_id, amount): which asset covers which requirement.

    A client's requirements and assets are laid end to end, each in its order, along the same line of
    money. Between two neighbouring ends the line belongs to one requirement and one asset: those whose
    ends come next. Beyond the last requirement lies what could be released, beyond the last asset what
    is uncovered, with null for the missing side. No pair is formed that shares nothing.
    """
    requirements = required.where("garantia_requerida > 0").select(
        F.col("cod_cli").alias("client_id"), F.col("id").alias("requirement_id"), "garantia_requerida")
    assets = pledged.where("valor > 0").select(
        F.col("cod").alias("client_id"), F.col("id").alias("asset_id"), "datadeposito", "valor")
    ends = _ends(requirements, ["requirement_id"], "garantia_requerida").select(
        "client_id", "end", "requirement_id").unionByName(
            _ends(assets, ["datadeposito", "asset_id"], "valor").select("client_id", "end", "asset_id"),
            allowMissingColumns=True)
    ids = ["requirement_id", "asset_id"]
    ends = _in_chunks(ends.groupBy("client_id", "end").agg(*[F.max(i).alias(i) for i in ids]),
                      ["client_id", "end"])
    here = Window.partitionBy("client_id", "chunk").orderBy("end")
    onward = here.rowsBetween(0, Window.unboundedFollowing)
    chunks = Window.partitionBy("client_id").orderBy("chunk")
    later = chunks.rowsBetween(1, Window.unboundedFollowing)

    def first_of(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("end")))

    beside = ends.groupBy("client_id", "chunk").agg(
        F.max("end").alias("last"), *[first_of(i).alias(i) for i in ids]).select(
            "client_id", "chunk", F.lag("last").over(chunks).alias("last_before"),
            *[F.first(i, True).over(later).alias(f"next_{i}") for i in ids])
    found = ends.select("client_id", "chunk", "end", F.lag("end").over(here).alias("before"),
                        *[F.first(i, True).over(onward).alias(i) for i in ids])
    start = F.coalesce("before", "last_before", F.lit(0))
    return found.join(beside, ["client_id", "chunk"]).select(
        "client_id", *[F.coalesce(i, f"next_{i}").alias(i) for i in ids],
        (F.col("end") - start).cast("decimal(30,2)").alias("amount"))
