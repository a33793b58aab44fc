"""What changed between two deliveries of a table whose rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import fill_missing


def row_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that stand in one delivery more often than in the other, with all columns.

    ``change`` is ``added`` or ``removed`` and ``copies`` says by how many. Rows are equal if all
    columns are, nulls included; order doesn't matter. Deliveries are counted against each other in
    one aggregation, which combines repeats where they are read.
    """
    names = earlier.columns
    both = later.select("*", F.lit(1).alias("copies")).unionByName(
        earlier.select("*", F.lit(-1).alias("copies")))
    moved = both.groupBy(*names).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return moved.select(*names, F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
                        F.abs("copies").alias("copies"))


def change_counts(changes: DataFrame, client_key: str) -> DataFrame:
    """(client_id, added_rows, removed_rows) of every client with a changed row."""
    of = {f"{change}_rows": F.sum(F.when(F.col("change") == change, F.col("copies")))
          for change in ("added", "removed")}
    counts = changes.groupBy(F.col(client_key).alias("client_id")).agg(
        *[column.alias(name) for name, column in of.items()])
    return fill_missing(counts, dict.fromkeys(of, 0))
