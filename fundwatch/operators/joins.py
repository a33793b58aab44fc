"""Join helpers that keep large inputs safe from skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def semi_join_keys(df: DataFrame, keys: DataFrame, key: str, keys_column: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``keys[keys_column]``.

    A key listed twice does not repeat rows. Adaptive execution broadcasts the
    key set where it proves small, and splits a hot key's partition where it doesn't.
    """
    ids = keys.select(F.col(keys_column).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(ids, key, "left_semi")
