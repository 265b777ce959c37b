"""Column rules shared by the reporting tables (all native Spark expressions)."""

from staysight.functions.calendar import (calendar_columns, day_name, month_name, month_start,
                                          season, year_month)
from staysight.functions.parsing import strict_date, strict_timestamp_ntz
from staysight.functions.revenue import revenue_null_safe, revenue_per_night, revenue_strict
from staysight.functions.rounding import (cents, half_up_div, mean, ratio_pct_1dp,
                                          round_mean_2dp, round_mean_1dp)
from staysight.functions.rules import (PRICE_TIERS, amount_label, price_tier, short_label,
                                       status_flag, surrogate_key)

__all__ = [
    "calendar_columns", "day_name", "month_name", "month_start", "season", "year_month",
    "strict_date", "strict_timestamp_ntz",
    "revenue_null_safe", "revenue_per_night", "revenue_strict",
    "cents", "half_up_div", "mean", "ratio_pct_1dp", "round_mean_2dp", "round_mean_1dp",
    "PRICE_TIERS", "amount_label", "price_tier", "short_label", "status_flag", "surrogate_key",
]
