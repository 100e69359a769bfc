"""Daily demand forecast per site and SKU by multiplicative decomposition.

The model explains a pair's daily items as::

    level(pair) x season(sku, date) x weekday(date) x event(date)

fitted only on history up to a cutoff:

* weekday: company-wide index of each weekday over the last 52 weeks;
* level: the pair's mean weekday-adjusted items over the last ``level_days``;
* season: for each SKU (pooled over its sites), weekday-adjusted items in a
  +/- ``season_radius`` day window around the same date one and two years
  earlier, relative to the same SKU's items in the ``level_days`` before the
  cutoff one and two years earlier (1.0 without such history);
* event: ``1 + beta (factor - 1)`` for dates a planned promotion covers, with
  ``beta`` the least-squares response of company-wide weekday-adjusted
  totals on past event days to the event factor.

Every component is an aggregate over the dense history, so fitting is a few
shuffles over pairs, SKUs and days; the model is a set of small tables that
``save_model`` writes and ``predict`` joins back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAIR = ["site_code", "sku"]
YEAR_DAYS = 364  # 52 weeks: the same weekday one year earlier


@dataclass
class DemandModel:
    weekday: DataFrame      # weekday, w_index, beta (event response)
    level: DataFrame        # site_code, sku, level
    season: DataFrame       # sku, sale_date, season
    cutoff: dt.date

    def tables(self) -> dict[str, DataFrame]:
        return {"weekday": self.weekday, "level": self.level, "season": self.season}


def _day(c: str = "sale_date"):
    return F.unix_date(F.col(c))


def fit(grid: DataFrame, windows: DataFrame, cutoff: dt.date, horizon_end: dt.date,
        level_days: int = 56, season_radius: int = 14) -> DemandModel:
    """Fit the decomposition on ``grid`` rows dated up to ``cutoff`` only."""
    train = grid.where(F.col("sale_date") <= F.lit(cutoff)) \
        .withColumn("weekday", F.weekday("sale_date"))
    last_year = train.where(F.col("sale_date") > F.lit(cutoff - dt.timedelta(days=YEAR_DAYS)))
    wd = last_year.groupBy("weekday").agg(F.sum("items_sold").alias("_s"))
    # Seven rows: the all-rows window only spans the weekdays.
    mean = F.sum("_s").over(Window.partitionBy()) / 7.0
    weekday = wd.select("weekday", F.when(mean > 0, F.col("_s") / mean)
                        .otherwise(F.lit(1.0)).alias("w_index"))
    adj = (train.join(F.broadcast(weekday), "weekday")
           .withColumn("y", F.when(F.col("w_index") > 0, F.col("items_sold") / F.col("w_index"))
                       .otherwise(F.col("items_sold").cast("double"))))

    recent_start = cutoff - dt.timedelta(days=level_days - 1)
    level = (adj.where(F.col("sale_date") >= F.lit(recent_start))
             .groupBy(*PAIR).agg((F.sum("y") / float(level_days)).alias("level")))

    sku_daily = adj.groupBy("sku", "sale_date").agg(F.sum("y").alias("g"))
    w = Window.partitionBy("sku").orderBy(_day()).rangeBetween(-season_radius, season_radius)
    smooth = sku_daily.withColumn("g_smooth", F.avg("g").over(w))
    # Reference level one and two years back: the level_days before the cutoff.
    base = None
    for years in (1, 2):
        lag = dt.timedelta(days=YEAR_DAYS * years)
        b = (sku_daily.where(F.col("sale_date").between(F.lit(recent_start - lag),
                                                         F.lit(cutoff - lag)))
             .groupBy("sku").agg((F.sum("g") / float(level_days)).alias(f"_b{years}")))
        base = b if base is None else base.join(b, "sku", "full")
    targets = sku_daily.select("sku").distinct().select(
        "sku", F.explode(F.sequence(F.lit(cutoff + dt.timedelta(days=1)),
                                    F.lit(horizon_end))).alias("sale_date"))
    season = targets
    for years in (1, 2):
        past = smooth.select("sku", F.date_add("sale_date", YEAR_DAYS * years).alias("sale_date"),
                             F.col("g_smooth").alias(f"_n{years}"))
        season = season.join(past, ["sku", "sale_date"], "left")
    season = season.join(base, "sku", "left")
    num = F.coalesce("_n1", F.lit(0.0)) + F.coalesce("_n2", F.lit(0.0))
    den = (F.when(F.col("_n1").isNotNull(), F.coalesce("_b1", F.lit(0.0))).otherwise(0.0)
           + F.when(F.col("_n2").isNotNull(), F.coalesce("_b2", F.lit(0.0))).otherwise(0.0))
    season = season.select("sku", "sale_date",
                           F.when(den > 0, num / den).otherwise(F.lit(1.0)).alias("season"))

    # Event response: company-wide adjusted totals on event days against the
    # mean of event-free days within season_radius days, over the last two years.
    since = cutoff - dt.timedelta(days=2 * YEAR_DAYS)
    company = (adj.where(F.col("sale_date") > F.lit(since))
               .groupBy("sale_date").agg(F.sum("y").alias("c"))
               .join(windows.select(F.col("event_day").alias("sale_date"), "factor"),
                     "sale_date", "left"))
    cw = Window.orderBy(_day()).rangeBetween(-season_radius, season_radius)
    # One row per day over two years: a single ordered window is bounded by the calendar.
    company = company.withColumn(
        "ref", F.avg(F.when(F.col("factor").isNull(), F.col("c"))).over(cw))
    ev = company.where(F.col("factor").isNotNull() & (F.col("ref") > 0))
    x = F.col("factor") - 1.0
    r = F.col("c") / F.col("ref") - 1.0
    beta = ev.agg(F.coalesce(
        F.least(F.greatest(F.try_divide(F.sum(x * r), F.sum(x * x)), F.lit(0.0)), F.lit(2.0)),
        F.lit(0.0)).alias("beta"), F.lit(1).alias("_one"))
    weekday = (weekday.withColumn("_one", F.lit(1))
               .join(beta, "_one").drop("_one"))
    return DemandModel(weekday, level, season, cutoff)


def predict(model: DemandModel, pairs: DataFrame, windows: DataFrame, start: dt.date,
            end: dt.date) -> DataFrame:
    """Non-negative predicted items per pair and date of [start, end]."""
    days = pairs.select(*PAIR, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sale_date"))
    ev = windows.select(F.col("event_day").alias("sale_date"), F.col("factor").alias("_ef"))
    pred = (days.withColumn("weekday", F.weekday("sale_date"))
            .join(F.broadcast(model.weekday), "weekday", "left")
            .join(model.level, PAIR, "left")
            .join(model.season, ["sku", "sale_date"], "left")
            .join(F.broadcast(ev), "sale_date", "left"))
    event = F.lit(1.0) + F.coalesce("beta", F.lit(0.0)) * (F.coalesce("_ef", F.lit(1.0)) - 1.0)
    value = (F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))
             * F.coalesce("w_index", F.lit(1.0)) * event)
    return pred.select(*PAIR, "sale_date", F.greatest(value, F.lit(0.0)).alias("predicted"))


def save_model(model: DemandModel, path: str) -> None:
    """Write the fitted tables below ``path`` (one Parquet folder each)."""
    for name, df in model.tables().items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")


def load_model(spark: SparkSession, path: str, cutoff: dt.date) -> DemandModel:
    t = {n: spark.read.parquet(f"{path}/{n}") for n in ("weekday", "level", "season")}
    return DemandModel(t["weekday"], t["level"], t["season"], cutoff)


def forecast_error(predictions: DataFrame, grid: DataFrame) -> DataFrame:
    """Weighted absolute error of the predictions and of the 364-day naive forecast."""
    naive = grid.select(*PAIR, F.date_add("sale_date", YEAR_DAYS).alias("sale_date"),
                        F.col("items_sold").alias("_naive"))
    j = (predictions.join(grid, [*PAIR, "sale_date"])
         .join(naive, [*PAIR, "sale_date"], "left"))
    actual = F.col("items_sold")
    return j.agg(
        (F.sum(F.abs(F.col("predicted") - actual)) / F.sum(actual)).alias("model_wape"),
        (F.sum(F.abs(F.coalesce("_naive", F.lit(0)) - actual)) / F.sum(actual))
        .alias("naive_wape"))
