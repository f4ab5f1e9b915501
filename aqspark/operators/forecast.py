"""Forecasts of the daily PM2.5 mean of each city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqspark.functions import risk_score
from aqspark.operators.marts import parameter_slice

#: Shares of the last day's departure from the usual level that may be kept.
_SHARES = tuple(i / 10 for i in range(11))


def _known_before(series: DataFrame, first: Column, last: Column, level_days: int) -> DataFrame:
    """What each city's earlier days tell about every day from ``first`` to
    ``last``: the usual level, and the latest mean."""
    first = F.greatest(F.date_add("measured_date", 1), first)
    ahead = series.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("day"))
    recent = F.when(F.datediff("day", "measured_date") <= level_days, F.col("avg_value"))
    return (ahead.groupBy("city", "country_code", "day")
            .agg(F.coalesce(F.median(recent), F.median("avg_value")).alias("level"),
                 F.max_by("avg_value", "measured_date").alias("latest")))


def forecast_city_pm25(daily: DataFrame, start: str | dt.date, end: str | dt.date,
                       level_days: int = 60, fit_days: int = 28) -> DataFrame:
    """Forecasts for every day from ``start`` to ``end`` of each city with a
    daily mean before ``start``.

    A city's PM2.5 falls back to its usual level, the median of its last
    ``level_days`` days, but not at once: a share of the latest departure from
    it stays.  For each day, the share is the one that would have served all
    cities best over the ``fit_days`` days before.  So a forecast depends on
    earlier days only.  ``actual`` is NULL for a day without a mean.
    """
    start, end = (F.lit(str(d)).cast("date") for d in (start, end))
    series = (parameter_slice(daily).where(F.col("city").isNotNull() & F.col("avg_value").isNotNull())
              .select("city", "country_code", "measured_date", "avg_value"))
    known = _known_before(series, F.date_sub(start, fit_days), end, level_days)
    actual = series.select(F.col("city").alias("c"), F.col("country_code").alias("cc"),
                           F.col("measured_date").alias("d"), F.col("avg_value").alias("actual"))
    known = known.join(actual, (F.col("city") == F.col("c")) & F.col("country_code").eqNullSafe(F.col("cc"))
                       & (F.col("day") == F.col("d")), "left").drop("c", "cc", "d")

    guess = F.col("level") + F.col("share") * (F.col("latest") - F.col("level"))
    tried = known.where(F.col("actual").isNotNull()).select("*", F.explode(F.array(*map(F.lit, _SHARES))).alias("share"))
    errors = tried.groupBy("day", "share").agg(F.sum(F.abs(guess - F.col("actual"))).alias("error"))
    later = F.sequence(F.greatest(F.date_add("day", 1), start), F.least(F.date_add("day", fit_days), end))
    best = (errors.where((F.col("day") < end) & (F.date_add("day", fit_days) >= start))
            .select("share", "error", F.explode(later).alias("day"))
            .groupBy("day", "share").agg(F.sum("error").alias("error"))
            .groupBy("day").agg(F.min_by("share", F.struct("error", "share")).alias("share")))

    cities = series.where(F.col("measured_date") < start).select("city", "country_code").distinct() \
        .withColumnsRenamed({"city": "c", "country_code": "cc"})
    share = F.coalesce("share", F.lit(0.0))
    predicted = F.greatest(F.lit(0.0), F.col("level") + share * (F.col("latest") - F.col("level")))
    return (known.where(F.col("day") >= start).join(best, "day", "left")
            .join(cities, (F.col("city") == F.col("c")) & F.col("country_code").eqNullSafe(F.col("cc")), "left_semi")
            .select(F.col("day").alias("measured_date"), "city", "country_code", "actual",
                    predicted.alias("predicted"), risk_score(predicted).alias("predicted_risk_score")))
