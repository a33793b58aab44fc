"""Null handling and code remapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn empty strings back into nulls in the given (default: all) string columns."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in names})


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows missing any of the ``subset`` columns (null, or blank text)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    keep = F.lit(True)
    for c in subset:
        present = F.col(c).isNotNull()
        if isinstance(types[c], T.StringType):
            present = present & (F.col(c) != F.lit(""))
        keep = keep & present
    return df.where(keep)


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls column by column with a default of that column's type.

    Explicit and typed: a text column never receives a number.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in defaults.items()})


def remap_codes(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace codes that differ between two systems, e.g. ``{'9001': '10007'}``.

    The mapping is a short literal list, so it is inlined into the plan as a
    map literal; no join and no shuffle. Codes absent from it are unchanged.
    """
    if not mapping:
        return df
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    lookup = F.create_map(*pairs)
    return df.withColumn(column, F.coalesce(F.try_element_at(lookup, F.col(column)),
                                            F.col(column)))
