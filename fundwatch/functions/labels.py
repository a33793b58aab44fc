"""Column expressions for change labels, thresholds and display text.

All arithmetic on quotes stays in decimal so that labels and threshold
decisions are exact; doubles appear only in the numeric ``change_pct``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_lit(x: int | float | str | Decimal) -> Column:
    """A decimal literal for a threshold, so comparisons stay exact."""
    return F.lit(Decimal(str(x)))


def tenths_half_up(numerator: Column, denominator: Column) -> Column:
    """``round_half_up(numerator / denominator)`` as an exact decimal(38,0).

    Both inputs are non-negative decimals and the denominator is positive.
    The remainder is taken exactly with ``%``, so a quotient that sits on a
    half is never misrounded by the finite scale of decimal division.
    """
    rem = numerator % denominator
    whole = ((numerator - rem) / denominator).cast("decimal(38,0)")
    return whole + F.when(rem * 2 >= denominator, F.lit(1)).otherwise(F.lit(0))


def one_decimal_text(tenths: Column) -> Column:
    """Render a count of tenths as text with one decimal: 38 -> '3.8', 3 -> '0.3'."""
    t = tenths.cast("decimal(38,0)")
    last = t % 10
    whole = ((t - last) / 10).cast("decimal(38,0)")
    return F.concat(whole.cast("string"), F.lit("."), last.cast("int").cast("string"))


def change_label(value: Column | str, prev_value: Column | str,
                 earlier_value: Column | str) -> Column:
    """Signed one-decimal percentage text for a quote change.

    ``prev_value`` is the previous day's value, already replaced by ``value``
    when that row is missing or null; ``earlier_value`` is the raw previous
    value (null when missing). The denominator is the current value, so
    100 -> 104 is '+3.8%'. A current value of 0 gives '0.0%' when the earlier
    value is missing, null or 0, else '-100.0%'. Otherwise the sign is '-'
    when the previous value is larger (so a tiny fall shows '-0.0%'), and the
    magnitude is rounded half up.
    """
    v, p, e = _col(value), _col(prev_value), _col(earlier_value)
    tenths = tenths_half_up(F.abs(v - p) * F.lit(1000), F.abs(v))
    nonzero = F.concat(F.when(p > v, F.lit("-")).otherwise(F.lit("+")),
                       one_decimal_text(tenths), F.lit("%"))
    zero = F.when(F.coalesce(e, F.lit(0)) == 0, F.lit("0.0%")).otherwise(F.lit("-100.0%"))
    return F.when(v == 0, zero).otherwise(nonzero)


def change_pct(value: Column | str, prev_value: Column | str) -> Column:
    """Signed relative change in percent of the current value; null when it is 0."""
    v, p = _col(value), _col(prev_value)
    return F.when(v != 0, ((v - p) / F.abs(v) * 100).cast("double"))


def breaches(value: Column | str, prev_value: Column | str, pct) -> Column:
    """Exact threshold test ``|value - prev| * 100 >= value * pct``.

    Inclusive, and the right side has no absolute value: a zero or negative
    current value always passes, even when flat. A null value never passes.
    """
    v, p = _col(value), _col(prev_value)
    return F.abs(v - p) * 100 >= v * decimal_lit(pct)


def currency_label(value: Column | str, symbol: str = "R$ ") -> Column:
    """``symbol`` plus the value with exactly 8 decimals and no grouping: 'R$ 1234.50000000'."""
    return F.concat(F.lit(symbol),
                    F.call_function("format_number", _col(value), F.lit("0.00000000")))


def strip_check_digit(code: Column | str) -> Column:
    """Drop a code's last character (its check digit); null when nothing is left."""
    text = _col(code).cast("string")
    return F.nullif(F.regexp_replace(text, ".$", ""), F.lit(""))
