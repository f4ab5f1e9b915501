"""Materialised models: the warehouse build, batch upserts of staging,
and date-range backfills of the daily mart.

Stored staging, fact and daily tables are partitioned by ``measured_date``:
every version of a reading shares its measuring time, so new deliveries only
ever touch their own dates, and rewrites replace just those partitions
(dynamic partition overwrite).  A rewrite first checkpoints what it will
write, so it never reads from the files it is replacing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.functions import utc_date
from aqspark.operators import marts, staging, star
from aqspark.operators.sizing import bounded_broadcast, materialize
from aqspark.schemas import DAILY_COLUMNS, FACT_COLUMNS, STAGING_COLUMNS

MODEL_NAMES = ("stg_measurements", "dim_location", "dim_pollutant", "fct_measurements",
               "agg_city_daily", "moving_average", "city_ranking", "temperature_pm25_pairs")


def _lay_out_by_date(df: DataFrame, small_per_date: bool, large: bool) -> DataFrame:
    if small_per_date:
        return df.repartition("measured_date")
    if large:
        return df.hint("rebalance", "measured_date")
    return df.sortWithinPartitions("measured_date")


def write_by_date(df: DataFrame, path: str, replace_dates_only: bool = False,
                  small_per_date: bool = False, large: bool = False) -> None:
    """Write ``df`` partitioned by measured_date.

    Three layouts:

    * ``large``: rows are shuffled by date, and adaptive execution splits heavy
      dates and joins light ones to the advised partition size, so the file
      count follows the data volume.
    * ``small_per_date`` (rows per date bounded, such as marts keyed by city
      and parameter): one file per date.
    * otherwise rows are sorted by date within each task; no shuffle.

    ``replace_dates_only`` replaces only the dates present in ``df`` and
    keeps all others.
    """
    writer = _lay_out_by_date(df, small_per_date, large).write.mode("overwrite") \
        .partitionBy("measured_date")
    writer.option("partitionOverwriteMode", "dynamic" if replace_dates_only else "static").parquet(path)


def replace_dates(df: DataFrame, path: str, dates: DataFrame, small_per_date: bool = False,
                  large: bool = False) -> None:
    """Let the stored table hold exactly the rows of ``df`` on ``dates``, its
    other dates unchanged.  A date without rows in ``df`` becomes empty.

    ``df`` should be materialised: it is read twice.
    """
    write_by_date(df, path, True, small_per_date, large)
    filled = {r[0] for r in df.select("measured_date").distinct().collect()}
    for date in {r[0] for r in dates.select("measured_date").distinct().collect()} - filled:
        df.drop("measured_date").limit(0).write.mode("overwrite").parquet(f"{path}/measured_date={date}")


def read_by_date(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a date-partitioned table back in its published column order."""
    return spark.read.parquet(path).select(*columns)


def _save_table(df: DataFrame, name: str, path: str, partition_by_date: bool,
                small_per_date: bool = False) -> None:
    if partition_by_date:
        df = _lay_out_by_date(df, small_per_date, not small_per_date)
    writer = df.write.mode("overwrite").format("parquet").option("path", path).option("partitionOverwriteMode", "static")
    if partition_by_date:
        writer = writer.partitionBy("measured_date")
    writer.saveAsTable(name)


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` at ``path`` as the named table, in place of its earlier
    version, and return the stored table."""
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    _save_table(df, name, path, partition_by_date=False)
    return spark.table(name)


def build_models(spark: SparkSession, raw: DataFrame, location: str,
                 as_of: str | dt.date, database: str = "air_quality") -> DataFrame:
    """Build all eight models from ``raw`` in dependency order, store each
    as a named table of ``database`` under ``location`` (replacing earlier
    versions), expose each under its plain name as a view for SQL and
    dashboard clients of the session, and return the stored city ranking.

    A table's new version is written to ``location`` before its name points to
    it, so readers of the earlier version are not disturbed.

    Every model reads its inputs back from the stored tables, so each heavy
    step (the deduplication above all) runs exactly once.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def table(name):
        return f"{database}.{name}"

    def save(df, name, by_date=False, small=False):
        _save_table(df, table(name), f"{location}/{name}", by_date, small)
        stored = spark.table(table(name))
        stored.createOrReplaceTempView(name)
        return stored

    stg = save(staging.stg_measurements(raw), "stg_measurements", by_date=True).select(*STAGING_COLUMNS)
    locations = save(star.dim_location(stg), "dim_location")
    pollutants = save(star.dim_pollutant(stg), "dim_pollutant")
    fct = save(star.fct_measurements(stg, bounded_broadcast(locations), bounded_broadcast(pollutants)),
               "fct_measurements", by_date=True).select(*FACT_COLUMNS)
    daily = save(marts.agg_city_daily(fct), "agg_city_daily", by_date=True, small=True).select(*DAILY_COLUMNS)
    save(marts.moving_average(daily), "moving_average")
    ranking = save(marts.city_ranking(daily, as_of), "city_ranking")
    save(marts.temperature_pm25_pairs(fct), "temperature_pm25_pairs")
    return ranking


def merge_into_staging(spark: SparkSession, staging_path: str, incoming_raw: DataFrame) -> None:
    """Upsert newly delivered raw rows into a stored, date-partitioned
    staging table; the latest valid delivery of each reading wins.

    Only the dates the new rows touch are read and rewritten (the group of
    readings without an id also rewrites the date its current row is on).
    """
    incoming = staging.valid_readings(incoming_raw)
    existing = spark.read.parquet(staging_path)
    new_dates = incoming.select(utc_date("measured_at").alias("measured_date"))
    null_key_dates = existing.where(F.col("measurement_id").isNull()).select("measured_date")
    touched = materialize(new_dates.unionByName(null_key_dates).distinct())
    base = existing.join(F.broadcast(touched), "measured_date", "left_semi")
    merged = materialize(staging.merge_latest(base, incoming))
    replace_dates(merged, staging_path, touched, large=True)


def backfill_daily(fct: DataFrame, mart_path: str, start: str | dt.date,
                   end: str | dt.date) -> None:
    """Recompute the daily mart for an inclusive date range and replace only
    those dates in the stored mart.  The dimensions behind ``fct`` come from
    all history; the date filter reaches the fact's scan."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    fresh = materialize(marts.agg_city_daily(fct.where(F.col("measured_date").between(lo, hi))))
    write_by_date(fresh, mart_path, replace_dates_only=True, small_per_date=True)
