"""Marts: daily statistics, PM2.5 trends, the city league table and the
temperature/PM2.5 pairs, plus the dashboard datasets built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.functions import risk_label, risk_label_for_score, risk_score, round_half_up
from aqspark.operators.quantiles import exact_quantiles
from aqspark.schemas import DAILY_COLUMNS, MOVING_AVERAGE_COLUMNS, RANKING_COLUMNS

DAILY_KEYS = ("measured_date", "city", "country_code", "parameter",
              "parameter_display_name", "parameter_category", "who_threshold")


def _date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def dated_pollutants(fct: DataFrame) -> DataFrame:
    """Fact rows that feed the daily mart: pollutants with a date."""
    return fct.where((F.col("is_pollutant") == F.lit(True)) & F.col("measured_date").isNotNull())


def agg_city_daily(fct: DataFrame) -> DataFrame:
    """Daily statistics, WHO exceedances and PM2.5 risk per city and pollutant.

    One grouped aggregate (partial aggregation before the shuffle).  The risk
    band uses the unrounded daily mean; the published statistics are rounded
    half away from zero to 2 places.  Repeated fact rows count each time.
    """
    daily = (dated_pollutants(fct).groupBy(*DAILY_KEYS).agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("min_v"),
        F.max("value").alias("max_v"),
        F.stddev_samp("value").alias("sd"),
        F.avg("who_exceedance_ratio").alias("ratio"),
        F.count_if(F.col("exceeds_who_threshold")).alias("hours_exceeding_who"),
        F.count(F.lit(1)).alias("measurement_count"),
    ))
    return daily.select(
        *DAILY_KEYS,
        round_half_up("mean", 2).alias("avg_value"),
        round_half_up("min_v", 2).alias("min_value"),
        round_half_up("max_v", 2).alias("max_value"),
        round_half_up("sd", 2).alias("stddev_value"),
        round_half_up("ratio", 2).alias("avg_who_ratio"),
        F.col("hours_exceeding_who").cast("bigint").alias("hours_exceeding_who"),
        F.col("measurement_count").cast("bigint").alias("measurement_count"),
        risk_score("mean", "parameter").alias("risk_score"),
        risk_label("mean", "parameter").alias("risk_label"),
    ).select(*DAILY_COLUMNS)


def parameter_slice(df: DataFrame, parameter: str = catalog.PM25) -> DataFrame:
    """Rows of one parameter's series."""
    return df.where(F.col("parameter") == F.lit(parameter))


def moving_average(daily: DataFrame, calendar: bool = False) -> DataFrame:
    """PM2.5 daily means with 7- and 3-step moving averages, change and trend.

    Series are (city, parameter), country ignored.  By default the windows
    count rows, so missing dates are skipped over; ``calendar=True`` makes
    them span calendar days, so gaps shorten the window.  All window columns
    share one partitioning and ordering: one shuffle, one sort.  The series
    of a city is one row per day, so a partition stays small at any scale.
    """
    pm = parameter_slice(daily).select(
        "measured_date", "city", "country_code", "parameter", "avg_value",
        "risk_score", "risk_label")
    series = Window.partitionBy("city", "parameter")
    if calendar:
        ordered = series.orderBy(F.unix_date("measured_date"))
        w7, w3 = ordered.rangeBetween(-6, 0), ordered.rangeBetween(-2, 0)
    else:
        ordered = series.orderBy("measured_date", "country_code")
        w7, w3 = ordered.rowsBetween(-6, 0), ordered.rowsBetween(-2, 0)
    step = series.orderBy("measured_date", "country_code")
    prev = F.lag("avg_value").over(step)
    out = pm.select(
        "*",
        round_half_up(F.avg("avg_value").over(w7), 2).alias("moving_avg_7d"),
        round_half_up(F.avg("avg_value").over(w3), 2).alias("moving_avg_3d"),
        round_half_up(F.col("avg_value") - prev, 2).alias("day_over_day_change"),
        F.when(F.col("avg_value") > prev, "Worsening")
         .when(F.col("avg_value") < prev, "Improving")
         .otherwise("Stable").alias("trend"),
    )
    return out.select(*MOVING_AVERAGE_COLUMNS)


def moving_average_kpis(moving: DataFrame) -> DataFrame:
    """Each series' latest row, for KPI tiles (NULL city included)."""
    latest = (parameter_slice(moving).groupBy("city")
              .agg(F.max_by(F.struct("country_code", "measured_date", "avg_value",
                                     "moving_avg_7d", "day_over_day_change", "trend",
                                     "risk_label"),
                            F.struct("measured_date", "country_code")).alias("r")))
    return latest.select(
        "city", "r.country_code", "r.measured_date", "r.avg_value",
        "r.moving_avg_7d", "r.day_over_day_change", "r.trend", "r.risk_label")


def city_trend(moving: DataFrame, cities=("Velmora", "Mardhan"),
               start: str | dt.date = "2025-03-10",
               end: str | dt.date = "2025-03-20") -> DataFrame:
    """Moving-average rows of chosen cities in an inclusive date range.

    The filter comes after the windows, so the first date in range still
    averages over earlier dates.
    """
    return moving.where(F.col("city").isin(*cities)
                        & F.col("measured_date").between(_date(start), _date(end)))


def trailing_days(daily: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``days``; no upper bound."""
    return daily.where(F.col("measured_date") >= F.date_sub(_date(as_of), days))


LABEL_RULES = ("alphabetical", "latest", "worst")


def city_ranking(daily: DataFrame, as_of: str | dt.date, days: int = 30,
                 label: str = "alphabetical") -> DataFrame:
    """Thirty-day PM2.5 league table of cities.

    Period statistics are unweighted over daily means.  ``label`` picks the
    current risk label: ``alphabetical`` (greatest text), ``latest`` (the most
    recent day's) or ``worst`` (the label of the highest score).  The rank is
    global over one row per city, a bounded set.
    """
    if label not in LABEL_RULES:
        raise ValueError(f"label must be one of {LABEL_RULES}")
    window = trailing_days(parameter_slice(daily), as_of, days)
    label_agg = {
        "alphabetical": F.max("risk_label"),
        "latest": F.max_by("risk_label", F.struct("measured_date", "risk_label")),
        "worst": F.max("risk_score"),
    }[label]
    per_city = window.groupBy("city", "country_code").agg(
        round_half_up(F.avg("avg_value"), 2).alias("avg_pm25_30d"),
        round_half_up(F.max("avg_value"), 2).alias("max_pm25_30d"),
        round_half_up(F.min("avg_value"), 2).alias("min_pm25_30d"),
        round_half_up(F.avg("risk_score"), 1).alias("avg_risk_score"),
        F.max("risk_score").cast("bigint").alias("max_risk_score"),
        label_agg.alias("current_risk_label"),
        F.sum("hours_exceeding_who").cast("bigint").alias("total_hours_exceeding_who"),
        F.count_distinct("measured_date").cast("bigint").alias("days_with_data"),
    )
    if label == "worst":
        per_city = per_city.withColumn("current_risk_label",
                                       risk_label_for_score("current_risk_label"))
    ranked = per_city.withColumn(
        "pollution_rank",
        F.rank().over(Window.orderBy(F.col("avg_pm25_30d").desc_nulls_last())).cast("bigint"))
    return ranked.select(*RANKING_COLUMNS)


def top_polluted_cities(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most polluted cities of a ranking, numbered 1..k."""
    order = Window.orderBy(F.col("avg_pm25_30d").desc_nulls_last(),
                           F.col("city").asc_nulls_last(),
                           F.col("country_code").asc_nulls_last())
    return (ranking.withColumn("position", F.row_number().over(order).cast("bigint"))
            .where(F.col("position") <= k)
            .select("position", "city", "country_code", "avg_pm25_30d",
                    "pollution_rank", "current_risk_label", "days_with_data"))


def exposure_risk_score(daily: DataFrame) -> DataFrame:
    """Slim daily PM2.5 risk mart for dashboards."""
    return parameter_slice(daily).select(
        "measured_date", "city", "country_code", "avg_value", "risk_score", "risk_label")


def city_risk_band_days(exposure: DataFrame) -> DataFrame:
    """Days each city spent in each PM2.5 risk band."""
    return (exposure.groupBy("city", "country_code", "risk_score")
            .agg(F.max("risk_label").alias("risk_label"),
                 F.count(F.lit(1)).cast("bigint").alias("days"))
            .select("city", "country_code", "risk_score", "risk_label", "days"))


def hourly_city_means(fct: DataFrame) -> DataFrame:
    """Unrounded hourly mean of every parameter per city."""
    return (fct.groupBy("city", "measured_date", "measured_hour", "parameter")
            .agg(F.avg("value").alias("mean_value"),
                 F.count(F.lit(1)).cast("bigint").alias("readings")))


def temperature_pm25_pairs(fct: DataFrame) -> DataFrame:
    """Hourly mean temperature and mean PM2.5 per city, where both exist.

    One conditional aggregate replaces the two hourly aggregates and their
    join: one scan, one shuffle.  Keys with a NULL part never pair.
    """
    keys = ("city", "measured_date", "measured_hour")
    pairs = (fct.where(F.col("parameter").isin(catalog.TEMPERATURE, catalog.PM25)
                       & F.col("city").isNotNull() & F.col("measured_date").isNotNull()
                       & F.col("measured_hour").isNotNull())
             .groupBy(*keys)
             .agg(F.avg(F.when(F.col("parameter") == catalog.TEMPERATURE, F.col("value"))).alias("temperature"),
                  F.avg(F.when(F.col("parameter") == catalog.PM25, F.col("value"))).alias("pm25_value")))
    return pairs.where(F.col("temperature").isNotNull() & F.col("pm25_value").isNotNull())


def series_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson correlation of hourly temperature against PM2.5 per city.

    Sample covariance over the product of sample standard deviations; NULL
    for fewer than two pairs or a constant series (no division error).
    """
    return (pairs.groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("pair_count"),
        F.try_divide(F.covar_samp("temperature", "pm25_value"),
                     F.stddev_samp("temperature") * F.stddev_samp("pm25_value")).alias("correlation")))


PERCENTILE_KEYS = ("measured_date", "city", "country_code", "parameter")


def daily_percentiles(fct: DataFrame, method: str = "banded") -> DataFrame:
    """Exact, interpolated daily median and 95th percentile per city and
    pollutant (repeated fact rows each counted).

    ``banded`` (default) never gathers a group in one task: a quantile
    sketch narrows each target to a band of values and only the band is
    ranked (see ``quantiles``).  ``direct`` uses Spark's exact percentile
    aggregate, whose final merge holds every distinct value of a group in
    one task; it suits small data.
    """
    rows = dated_pollutants(fct)
    if method == "direct":
        q = (rows.groupBy(*PERCENTILE_KEYS)
             .agg(F.percentile("value", [0.5, 0.95]).alias("q")))
        return q.select(*PERCENTILE_KEYS, F.col("q")[0].alias("median_value"),
                        F.col("q")[1].alias("p95_value"))
    if method != "banded":
        raise ValueError("method must be 'banded' or 'direct'")
    return exact_quantiles(rows, list(PERCENTILE_KEYS), "value", [0.5, 0.95],
                           ["median_value", "p95_value"])


def daily_percentiles_approx(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile (bounded-memory sketch;
    rank error about 1/accuracy of the group size, answers are group values)."""
    q = (dated_pollutants(fct).groupBy(*PERCENTILE_KEYS)
         .agg(F.percentile_approx("value", [0.5, 0.95], accuracy).alias("q")))
    return q.select(*PERCENTILE_KEYS, F.col("q")[0].alias("median_value"),
                    F.col("q")[1].alias("p95_value"))


def city_pm25_hourly_profile(fct: DataFrame, start: str | dt.date | None = None,
                             end: str | dt.date | None = None) -> DataFrame:
    """Mean PM2.5 per city and UTC hour of day (0-23), optionally over an
    inclusive date range: the daily cycle behind rush-hour peaks."""
    rows = parameter_slice(fct).where(F.col("city").isNotNull() & F.col("measured_hour").isNotNull())
    if start is not None:
        rows = rows.where(F.col("measured_date") >= _date(start))
    if end is not None:
        rows = rows.where(F.col("measured_date") <= _date(end))
    return (rows.groupBy("city", "measured_hour")
            .agg(F.avg("value").alias("mean_pm25"),
                 F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.count_distinct("measured_date").cast("bigint").alias("days")))
