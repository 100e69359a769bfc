"""Column expressions shared by the operators: parsing, calendar, scoring."""

from shelfwise.functions.parsing import (
    parse_date, parse_whole_number, units_per_package, trim_space, fold_label,
    utc_date,
)
from shelfwise.functions.calendar import with_calendar, weekday_index, month_end
from shelfwise.functions.scoring import (
    quartile_score, clamp_score, tukey_fences, popularity_tier, discrete_percentile,
)

__all__ = [
    "parse_date", "parse_whole_number", "units_per_package", "trim_space", "fold_label",
    "utc_date", "with_calendar", "weekday_index", "month_end", "quartile_score",
    "clamp_score", "tukey_fences", "popularity_tier", "discrete_percentile",
]
