"""Sales and popularity history up to a cutoff, forecasts and restock amounts.

These answer planning questions for every brand (and site) at once; a single
question is a filter on the result.  History is never filled, extrapolated
or interpolated: a year without sales for a period simply has no total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import month_end
from shelfwise.functions.scoring import popularity_tier


def month_totals(enriched_by_month: DataFrame, by: tuple[str, ...] = ("product_name",)) -> DataFrame:
    """Items per ``by`` keys, year and month from monthly enriched sales; NULL totals dropped."""
    return (enriched_by_month.where(F.col("product_name").isNotNull() & F.col("year").isNotNull())
            .groupBy(*by, "year", "month").agg(F.sum("items_sold").alias("items_sold"))
            .where(F.col("items_sold").isNotNull()))


def _spread(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_years"), F.sum(value).alias("total"),
                 F.avg(value).alias("mean"), F.median(value).alias("median"),
                 F.min(value).alias("min"), F.max(value).alias("max")))


def history_by_year(enriched: DataFrame) -> DataFrame:
    """Items per brand and year; a year of only NULL items gives NULL."""
    return (enriched.where(F.col("product_name").isNotNull())
            .groupBy("product_name", "year").agg(F.sum("items_sold").alias("items_sold")))


def history_by_month(enriched: DataFrame) -> DataFrame:
    """Per brand and calendar month: count, sum, mean, median, min, max across years."""
    return _spread(month_totals(enriched), ["product_name", "month"], "items_sold")


def history_by_day(enriched: DataFrame) -> DataFrame:
    """Per brand and calendar day (month, day): the same statistics across years."""
    daily = (enriched.where(F.col("product_name").isNotNull())
             .groupBy("product_name", "year", "month", "day")
             .agg(F.sum("items_sold").alias("items_sold"))
             .where(F.col("items_sold").isNotNull()))
    return _spread(daily, ["product_name", "month", "day"], "items_sold")


def popularity_history(scores: DataFrame, as_of: dt.date) -> DataFrame:
    """Per brand and calendar month: years scored and mean, min and max score.

    Only months that ended on or before ``as_of`` count.
    """
    return (scores.where(F.col("product_name").isNotNull()
                         & (month_end("year", "month") <= F.lit(as_of)))
            .groupBy("product_name", "month")
            .agg(F.count(F.lit(1)).alias("n_months"),
                 F.avg("popularity_score").alias("mean_score"),
                 F.min("popularity_score").alias("min_score"),
                 F.max("popularity_score").alias("max_score")))


def tiers(scores: DataFrame) -> DataFrame:
    """Every monthly score with its named band."""
    return scores.select("month", "year", "product_name", "popularity_score",
                         popularity_tier(F.col("popularity_score")).alias("tier"))


def trend(scores: DataFrame, months: int = 3, high: float = 80.0,
          low: float = 20.0) -> DataFrame:
    """Flag brands scoring high (rising_star) or low (review) over ``months`` months.

    The window of a scored month is that month and the ``months - 1``
    calendar months before it; a flag needs all of them scored.
    """
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("product_name").orderBy(idx).rangeBetween(-(months - 1), 0)
    s = (scores.where(F.col("product_name").isNotNull())
         .select("product_name", "year", "month", "popularity_score")
         .withColumns({"months_present": F.count(F.lit(1)).over(w).cast("int"),
                       "min_score": F.min("popularity_score").over(w),
                       "max_score": F.max("popularity_score").over(w)}))
    full = F.col("months_present") == months
    return s.select(
        "product_name", "year", "month", "months_present", "min_score", "max_score",
        F.when(full & (F.col("min_score") >= high), "rising_star")
        .when(full & (F.col("max_score") < low), "review")
        .otherwise("steady").alias("trend"))


def forecast(month_totals: DataFrame, pop_history: DataFrame, year: int, month: int,
             as_of: dt.date, by: tuple[str, ...] = ("product_name",),
             default_score: float = 50.0) -> DataFrame:
    """Pessimistic, expected and optimistic items for (``year``, ``month``) per ``by``.

    History is the target calendar month in earlier years that ended by
    ``as_of``: pessimistic is the smallest total, optimistic the largest, and
    expected lies between them at the brand's mean past score for that month
    (``default_score`` when it has none).  Keys without history have no row.
    """
    hist = (month_totals
            .where((F.col("month") == month) & (F.col("year") < year)
                   & (month_end("year", "month") <= F.lit(as_of)))
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.min("items_sold").alias("pessimistic"),
                 F.max("items_sold").alias("optimistic")))
    score = (pop_history.where(F.col("month") == month)
             .select("product_name", "mean_score"))
    return _scenarios(hist.join(score, "product_name", "left")
                      .withColumns({"year": F.lit(year), "month": F.lit(month)}), by, default_score)


def _scenarios(spread: DataFrame, by: tuple[str, ...], default_score: float) -> DataFrame:
    """The three forecasts from past totals and the brand's mean score."""
    ms = F.coalesce(F.col("mean_score"), F.lit(float(default_score)))
    lo, hi = F.col("pessimistic"), F.col("optimistic")
    return spread.select(*by, "year", "month", "n_years",
                         "pessimistic", (lo + (hi - lo) * ms / F.lit(100.0)).alias("expected"),
                         "optimistic", ms.alias("mean_score"))


def forecast_months(month_totals: DataFrame, scores: DataFrame, months: DataFrame,
                    by: tuple[str, ...] = ("product_name",), default_score: float = 50.0) -> DataFrame:
    """``forecast`` for every row (year, month) of ``months`` at once.

    Each target month sees the same calendar month of earlier years only.
    ``scores`` are monthly popularity scores; ``months`` is a short list.
    """
    past = lambda df: (df.withColumnRenamed("year", "_past")
                       .join(F.broadcast(months.select("year", "month")), "month").where("_past < year"))
    spread = (past(month_totals).groupBy("year", "month", *by)
              .agg(F.count(F.lit(1)).alias("n_years"), F.min("items_sold").alias("pessimistic"),
                   F.max("items_sold").alias("optimistic")))
    mean = past(scores).groupBy("year", "month", "product_name").agg(F.avg("popularity_score").alias("mean_score"))
    return _scenarios(spread.join(mean, ["year", "month", "product_name"], "left"), by, default_score)


def restock(site_forecast: DataFrame, on_hand: DataFrame,
            by: tuple[str, ...] = ("product_name", "site_code")) -> DataFrame:
    """Items to restock per brand and site under each scenario, net of stock on hand."""
    oh = F.coalesce(F.col("on_hand"), F.lit(0)).cast("bigint")

    def need(c: str):
        return F.greatest(F.lit(0), F.ceil(F.col(c)).cast("bigint") - oh).cast("bigint")

    return (site_forecast.join(on_hand, list(by), "left")
            .select(*by, oh.alias("on_hand"),
                    need("pessimistic").alias("restock_pessimistic"),
                    need("expected").alias("restock_expected"),
                    need("optimistic").alias("restock_optimistic")))


def brand_on_hand(products: DataFrame, latest_levels: DataFrame,
                  by: tuple[str, ...] = ("product_name", "site_code")) -> DataFrame:
    """Per brand and site: the latest levels of the brand's distinct SKUs, summed."""
    brand_skus = (products.where(F.col("brand_name").isNotNull())
                  .select(F.col("brand_name").alias("product_name"), "sku").distinct())
    return (brand_skus.join(latest_levels, "sku")
            .groupBy(*by).agg(F.sum("level").alias("on_hand")))
