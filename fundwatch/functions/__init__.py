"""Column expressions and small DataFrame helpers shared by the operators."""

from fundwatch.functions.cleaning import blank_to_null, drop_incomplete, fill_missing, remap_codes
from fundwatch.functions.dates import (display_date, is_weekday, next_business_day,
                                       previous_business_day, previous_business_day_col,
                                       run_stamp, trailing_month)
from fundwatch.functions.labels import (breaches, change_label, change_pct, currency_label,
                                        decimal_lit, strip_check_digit, tenths_half_up)

__all__ = ["blank_to_null", "breaches", "change_label", "change_pct", "currency_label",
           "decimal_lit", "display_date", "drop_incomplete", "fill_missing", "is_weekday",
           "next_business_day", "previous_business_day", "previous_business_day_col",
           "remap_codes", "run_stamp", "strip_check_digit", "tenths_half_up", "trailing_month"]
