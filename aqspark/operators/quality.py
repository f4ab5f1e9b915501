"""Data-quality reports on the raw deliveries and the staged readings.

These answer operational questions: how dirty is each day's ingest, how
often is a reading re-sent or corrected, how late do readings arrive, how
complete is each sensor's series, and which stations or parameters are
inconsistent.  All are grouped aggregates or windows over bounded series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.functions import hours_between, measurement_id, utc_date
from aqspark.operators.sizing import dealt_out
from aqspark.operators.staging import merge_resent, valid_condition, valid_readings, winner_order
from aqspark.operators.star import station_choice_order
from aqspark.schemas import RAW_COLUMNS

_KEY = ("sensor_id", "measured_at", "parameter")


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Rows per poll cycle and city, plus a per-cycle total with city NULL.

    A rollup computes both levels in one aggregate; the grand total is
    dropped by its grouping id, not by testing for NULL.
    """
    rolled = (raw.rollup("ingested_at", "city")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                   F.grouping_id().alias("gid")))
    return rolled.where(F.col("gid") < 3).select("ingested_at", "city", "rows")


def rows_by_content(raw: DataFrame) -> DataFrame:
    """Raw rows with exact repeats in the same partition.

    Few rows are repeats, so tasks that looked for them before the shuffle would
    hold nearly all rows of their input and merge next to none.
    """
    return dealt_out(raw.select(*RAW_COLUMNS), *RAW_COLUMNS)


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per ingest day and city: rows, rows failing each staging rule, valid
    rows and exact repeats.

    Repeats need distinct rows, so the rows are first grouped on all 12
    columns (NaN equals NaN, NULL equals NULL in grouping) with a count;
    every other figure is a weighted sum over those groups, so the second
    aggregate runs on the already-reduced data.
    """
    distinct_rows = rows_by_content(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    flags = {
        "null_value": value.isNull(),
        "nan_value": F.isnan(value),
        "negative_value": (value < 0) & ~F.isnan(value),
        "null_measured_at": F.col("measured_at").isNull(),
        "null_sensor_id": F.col("sensor_id").isNull(),
        "null_location_id": F.col("location_id").isNull(),
        "null_parameter": F.col("parameter").isNull(),
        "valid_rows": valid_condition(),
    }
    weighted = [F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint").alias(name)
                for name, cond in flags.items()]
    per_day = (distinct_rows.groupBy(utc_date("ingested_at").alias("ingest_date"), "city")
               .agg(F.sum("n").cast("bigint").alias("rows"), *weighted,
                    F.count(F.lit(1)).alias("distinct_rows")))
    return per_day.select(
        "ingest_date", "city", "rows", *flags.keys(),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def keyed_valid_readings(raw: DataFrame) -> DataFrame:
    """Valid, normalised deliveries that have a reading id (parameter set)."""
    return valid_readings(raw).where(F.col("parameter").isNotNull())


def reading_summary(raw: DataFrame) -> DataFrame:
    """One row per reading id summarising all its valid deliveries.

    Columns: the key, ``measurement_id``, ``deliveries``, ``distinct_values``,
    ``first_ingested_at``, ``last_ingested_at``, ``first_value`` (value of the
    earliest delivery, smallest on a tie) and the staged winner's ``city``,
    ``value`` and ``measured_date``.

    Re-sent rows are merged first, so that neither a task nor the shuffle holds
    every delivery.  What is left is dealt out by reading and summed up per
    (reading, value), then per reading: counting the rows of the first gives the
    distinct values without a distinct-aggregate expansion.
    """
    merged = merge_resent(keyed_valid_readings(raw), F.count(F.lit(1)).alias("n"),
                          F.min("ingested_at").alias("first_ing"))
    per_value = (merged.repartition(*_KEY).groupBy(*_KEY, "value")
                 .agg(F.sum("n").alias("n"),
                      F.min("first_ing").alias("first_ing"),
                      F.max("ingested_at").alias("last_ing"),
                      F.min(winner_order()).alias("w")))
    per_reading = (per_value.groupBy(*_KEY).agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min("first_ing").alias("first_ingested_at"),
        F.max("last_ing").alias("last_ingested_at"),
        F.min(F.struct("first_ing", "value")).alias("first"),
        F.min("w").alias("w")))
    return per_reading.select(
        *_KEY,
        measurement_id("sensor_id", "measured_at", "parameter").alias("measurement_id"),
        "deliveries", "distinct_values", "first_ingested_at", "last_ingested_at",
        F.col("first.value").alias("first_value"),
        F.col("w.p_city").alias("city"),
        F.col("w.p_value").alias("final_value"),
        utc_date("measured_at").alias("measured_date"),
    )


def replay_profile(summary: DataFrame) -> DataFrame:
    """Deliveries, distinct values and delivery span per reading."""
    return summary.select("measurement_id", "deliveries", "distinct_values",
                          "first_ingested_at", "last_ingested_at")


def value_corrections(summary: DataFrame) -> DataFrame:
    """Readings whose valid deliveries carry more than one value."""
    return (summary.where(F.col("distinct_values") > 1)
            .select("measurement_id", "sensor_id", "measured_at", "first_value",
                    "final_value", F.col("distinct_values").alias("versions")))


def late_readings(summary: DataFrame, hours: float = catalog.LOOKBACK_HOURS) -> DataFrame:
    """Readings first delivered more than ``hours`` after their hour ended."""
    delay = hours_between("first_ingested_at", "measured_at")
    return (summary.where(delay > F.lit(float(hours)))
            .select("measurement_id", "city", "parameter", "measured_at",
                    "first_ingested_at", delay.alias("delay_hours")))


def reading_lags(summary: DataFrame) -> DataFrame:
    """First-delivery lag in hours of each reading, with its staged city
    and date."""
    return summary.select("measurement_id", "city", "measured_date",
                          hours_between("first_ingested_at", "measured_at").alias("lag_hours"))


def ingest_lag_by_city(summary: DataFrame) -> DataFrame:
    """Mean and maximum first-delivery lag per city and measured date."""
    return (reading_lags(summary).groupBy("city", "measured_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.avg("lag_hours").alias("mean_lag_hours"),
                 F.max("lag_hours").alias("max_lag_hours")))


def ingest_lag_quantiles_approx(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of first-delivery lag per
    city, from a bounded-memory quantile sketch."""
    q = (reading_lags(summary).groupBy("city")
         .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
              F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("city", "readings", F.col("q")[0].alias("p50_lag_hours"),
                    F.col("q")[1].alias("p90_lag_hours"), F.col("q")[2].alias("p99_lag_hours"))


def distinct_readings_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact deliveries and estimated distinct readings per city and day.

    The estimate is a HyperLogLog++ sketch over the reading key, merged
    across tasks, so it sizes deduplication without a distinct shuffle.
    """
    v = keyed_valid_readings(raw)
    return (v.groupBy("city", utc_date("measured_at").alias("measured_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"),
                 F.approx_count_distinct(F.struct(*_KEY), rsd).cast("bigint").alias("readings_estimate")))


def sensor_daily_coverage(stg: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Readings, distinct hours and hourly coverage per sensor, day and
    parameter."""
    return (stg.groupBy("sensor_id", "measured_date", "parameter")
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.count_distinct("measured_hour").cast("bigint").alias("hours_reported"))
            .withColumn("coverage", F.col("hours_reported") / F.lit(float(hours_per_day))))


def station_attribute_conflicts(stg: DataFrame) -> DataFrame:
    """Stations reported with more than one attribute set."""
    attrs = ("location_name", "city", "country_code", "latitude", "longitude")
    sets = stg.where(F.col("location_id").isNotNull()).select("location_id", *attrs).distinct()
    per_station = sets.groupBy("location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attribute_sets"),
        F.count_distinct("location_name").cast("bigint").alias("names"),
        F.count_distinct("city").cast("bigint").alias("cities"),
        F.min(station_choice_order()).alias("chosen"))
    return (per_station.where(F.col("attribute_sets") > 1)
            .select("location_id", "attribute_sets", "names", "cities",
                    F.col("chosen.location_name").alias("chosen_name")))


def parameter_unit_conflicts(pollutants: DataFrame) -> DataFrame:
    """Parameters observed in more than one unit (the fact's repeat factor)."""
    return (pollutants.groupBy("parameter")
            .agg(F.count(F.lit(1)).cast("bigint").alias("unit_count"),
                 F.array_sort(F.collect_list("unit")).alias("unit_list"))
            .where(F.col("unit_count") > 1))


def unknown_parameters(stg: DataFrame) -> DataFrame:
    """Staged parameters outside the catalogue, NULL included."""
    p = F.col("parameter")
    return (stg.where(p.isNull() | ~p.isin(*catalog.ALLOWED_PARAMETERS))
            .groupBy("parameter")
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.min("measured_at").alias("first_measured_at"),
                 F.max("measured_at").alias("last_measured_at")))


def exceedance_episodes(stg: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours above the WHO limit per station and
    pollutant.

    Hourly levels are means per station, parameter and hour.  A run starts
    at an exceeding hour whose previous hour in the series is missing, not
    exactly one hour earlier, or not exceeding; a running sum of starts
    numbers the runs.  Each window partition is one station-parameter
    series of hourly rows.
    """
    limits = F.create_map(*[x for k, v in catalog.WHO_THRESHOLDS.items() for x in (F.lit(k), F.lit(v))])
    hourly = (stg.where(F.col("location_id").isNotNull()
                        & F.col("parameter").isin(*catalog.WHO_THRESHOLDS.keys()))
              .groupBy("location_id", "parameter", "measured_at")
              .agg(F.avg("value").alias("level"))
              .withColumn("exceeds", F.col("level") > F.try_element_at(limits, F.col("parameter"))))
    series = Window.partitionBy("location_id", "parameter").orderBy("measured_at")
    prev_at = F.lag("measured_at").over(series)
    prev_exceeds = F.lag("exceeds").over(series)
    continues = (prev_exceeds == F.lit(True)) & \
        (F.unix_micros("measured_at") - F.unix_micros(prev_at) == F.lit(3_600_000_000))
    starts = hourly.withColumn("start", F.when(F.col("exceeds") & ~F.coalesce(continues, F.lit(False)), 1).otherwise(0))
    numbered = starts.withColumn("episode", F.sum("start").over(series.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.where(F.col("exceeds"))
            .groupBy("location_id", "parameter", "episode")
            .agg(F.min("measured_at").alias("episode_start"),
                 F.max("measured_at").alias("episode_end"),
                 F.count(F.lit(1)).cast("bigint").alias("hours"),
                 F.max("level").alias("peak_level"))
            .select("location_id", "parameter", "episode_start", "episode_end", "hours", "peak_level"))


def distinct_raw_deliveries(raw: DataFrame) -> DataFrame:
    """Raw rows with exact repeats removed (NaN equal to NaN)."""
    return rows_by_content(raw).distinct()


def station_daily_exceedance_hours(stg: DataFrame) -> DataFrame:
    """Distinct measuring hours above the WHO limit per station, pollutant
    and day, next to the hours reported.

    Unlike the daily mart's exceedance count, this counts hours of the
    station's own staged series, so a parameter seen in several units is
    not counted once per unit.
    """
    limits = F.create_map(*[x for k, v in catalog.WHO_THRESHOLDS.items() for x in (F.lit(k), F.lit(v))])
    rows = (stg.where(F.col("location_id").isNotNull()
                      & F.col("parameter").isin(*catalog.WHO_THRESHOLDS.keys()))
            .withColumn("over", F.col("value") > F.try_element_at(limits, F.col("parameter"))))
    return (rows.groupBy("location_id", "parameter", "measured_date")
            .agg(F.count_distinct("measured_hour").cast("bigint").alias("hours_reported"),
                 F.count_distinct(F.when(F.col("over"), F.col("measured_hour"))).cast("bigint")
                 .alias("hours_exceeding"),
                 F.max("value").alias("peak_value")))


def station_coverage_gaps(stg: DataFrame) -> DataFrame:
    """Runs of missing measuring hours in each station's series per
    parameter: between two consecutive reported instants more than an hour
    apart, the gap runs from one hour after the first to one hour before the
    second.  ``missing_hours`` counts the whole hours in between.

    Reported instants are first reduced to distinct (station, parameter,
    instant) rows, so each window partition is one series of hours.
    """
    instants = (stg.where(F.col("location_id").isNotNull() & F.col("parameter").isNotNull())
                .groupBy("location_id", "parameter", "measured_at").agg(F.count(F.lit(1)).alias("n")))
    series = Window.partitionBy("location_id", "parameter").orderBy("measured_at")
    hour = F.lit(3_600_000_000)
    step = F.unix_micros("measured_at") - F.unix_micros(F.lag("measured_at").over(series))
    gaps = instants.withColumn("step", step).where(F.col("step") > hour)
    return gaps.select(
        "location_id", "parameter",
        F.timestamp_micros(F.unix_micros("measured_at") - F.col("step") + hour).alias("gap_start"),
        F.timestamp_micros(F.unix_micros("measured_at") - hour).alias("gap_end"),
        (F.floor((F.col("step") - 1) / hour)).cast("bigint").alias("missing_hours"))
