"""Calendar parts of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_calendar(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Append year, month, day and the full English weekday name of ``date_col``.

    All four are NULL where the date is NULL.
    """
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday_name": F.date_format(d, "EEEE"),
    })


def weekday_index(d: Column | str) -> Column:
    """Weekday number with Monday = 0 ... Sunday = 6."""
    return F.weekday(F.col(d) if isinstance(d, str) else d)


def month_end(year: Column | str, month: Column | str) -> Column:
    """Last calendar day of a (year, month)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.last_day(F.make_date(y, m, F.lit(1)))
