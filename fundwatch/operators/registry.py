"""Fund registry: visible funds, fund codes by tax id, and the crosswalk used by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.functions.cleaning import blank_to_null, remap_codes
from fundwatch.functions.labels import currency_label, strip_check_digit

# Fund code that the quote system still uses for a fund the registry knows
# under a newer code: old code -> registry code.
DEFAULT_CODE_MAPPING = {"9001": "10007"}


def is_visible():
    """Either visibility flag is 1; a null flag is not 1."""
    return (F.col("visible_portal") == 1) | (F.col("visible") == 1)


def visible_funds(register: DataFrame) -> DataFrame:
    """Tax id and name of every visible register row; repeats are kept."""
    return register.where(is_visible()).select("tax_id", "fund_name")


def fund_codes(register: DataFrame, accounts: DataFrame) -> DataFrame:
    """One name and fund code per visible tax id that has at least one account row.

    Name and code are independent maxima (they may come from different rows);
    the code is the greatest account code, numerically, without its last
    character, taken after the maximum. Both sides are reduced to one row per
    tax id before the join, and the account table is first narrowed to the
    visible tax ids, a small broadcast key set.
    """
    visible = visible_funds(register)
    names = visible.groupBy("tax_id").agg(F.max("fund_name").alias("fund_name"))
    ids = visible.select("tax_id").distinct()
    codes = (accounts.join(ids, "tax_id", "left_semi")
             .groupBy("tax_id").agg(F.max("account_code").alias("code")))
    return names.join(codes, "tax_id").select(
        "tax_id", "fund_name", strip_check_digit("code").alias("fund_id"))


def fund_registry(register: DataFrame, accounts: DataFrame, distinct: bool = False) -> DataFrame:
    """The crosswalk of tax id, name and fund code, one row per visible register row.

    A tax id with k visible rows appears k times, as reports join it;
    ``distinct=True`` gives one row per tax id (the same rows as ``fund_codes``).
    """
    codes = fund_codes(register, accounts)
    if distinct:
        return codes
    return codes.join(visible_funds(register).select("tax_id"), "tax_id").select(
        "tax_id", "fund_name", "fund_id")


def enrich(df: DataFrame, registry: DataFrame, how: str = "inner") -> DataFrame:
    """Add the registry's tax id and name by fund code text (one row per matching pair)."""
    reg = registry.select("fund_id", "tax_id", "fund_name")
    return df.join(reg, "fund_id", how)


def current_quotes(latest: DataFrame, registry: DataFrame,
                   mapping: dict[str, str] | None = None,
                   keep_unquoted: bool = False) -> DataFrame:
    """Latest price per registered fund, with update date, tax id and name.

    The code mapping applies after the latest row is chosen. The inner form
    drops unregistered and unquoted funds; ``keep_unquoted`` keeps every
    registry row, with null date and value when it has no quote.
    """
    mapping = DEFAULT_CODE_MAPPING if mapping is None else mapping
    quoted = remap_codes(latest, "fund_id", mapping).select("fund_id", "quote_date", "value")
    reg = registry.select("fund_id", "tax_id", "fund_name")
    joined = quoted.join(reg, "fund_id", "right" if keep_unquoted else "inner")
    return joined.select(F.col("quote_date").alias("last_update"),
                         currency_label("value").alias("current_value"),
                         "tax_id", "fund_name")


def unregistered_quoted_funds(latest: DataFrame, registry: DataFrame,
                              mapping: dict[str, str] | None = None) -> DataFrame:
    """Quoted funds (after the mapping) that no registry row matches."""
    mapping = DEFAULT_CODE_MAPPING if mapping is None else mapping
    quoted = remap_codes(latest, "fund_id", mapping)
    known = registry.where(F.col("fund_id").isNotNull()).select("fund_id")
    return quoted.join(known, "fund_id", "left_anti").select("fund_id", "quote_date", "value")


def registered_unquoted_funds(registry_distinct: DataFrame, latest: DataFrame,
                              mapping: dict[str, str] | None = None) -> DataFrame:
    """Registry rows whose fund code is null or has no latest quote (after the mapping)."""
    mapping = DEFAULT_CODE_MAPPING if mapping is None else mapping
    quoted = remap_codes(latest, "fund_id", mapping).select("fund_id")
    return registry_distinct.join(quoted, "fund_id", "left_anti").select(
        "tax_id", "fund_name", "fund_id")


def by_digits(df: DataFrame) -> DataFrame:
    """``df`` with tax ids as their digits, null when there are none: punctuation doesn't matter."""
    return blank_to_null(df.withColumn("tax_id", F.regexp_replace("tax_id", "[^0-9]", "")), ["tax_id"])


def unmatched_fund_resolution(unmatched: DataFrame, register: DataFrame,
                              accounts: DataFrame) -> DataFrame:
    """Why each unregistered quoted fund is missing, and where it may be registered.

    One row per fund and tax id of its accounts. ``status`` is ``no_account``, ``unregistered``
    (no register row), ``hidden`` (only invisible ones) or ``visible``; ``registered_as`` is the
    greatest fund code that the registry gives that tax id.
    """
    owners = (by_digits(accounts).select(strip_check_digit("account_code").alias("fund_id"), "tax_id")
              .where("fund_id IS NOT NULL AND tax_id IS NOT NULL").distinct())
    known = by_digits(register).select("tax_id", "fund_name",
                            F.coalesce(is_visible(), F.lit(False)).alias("shown"))
    known = known.groupBy("tax_id").agg(F.max("fund_name").alias("fund_name"),
                                        F.max("shown").alias("shown"))
    codes = (by_digits(fund_codes(register, accounts))
             .select("tax_id", F.expr("try_cast(fund_id AS bigint)").alias("code"))
             .groupBy("tax_id").agg(F.max("code").cast("string").alias("registered_as")))
    status = (F.when(F.col("tax_id").isNull(), "no_account").when(F.col("shown"), "visible")
              .when(~F.col("shown"), "hidden").otherwise("unregistered"))
    return (unmatched.select("fund_id", "quote_date").distinct().join(owners, "fund_id", "left")
            .join(known, "tax_id", "left").join(codes, "tax_id", "left")
            .select("fund_id", "quote_date", "tax_id", status.alias("status"), "fund_name",
                    "registered_as"))
