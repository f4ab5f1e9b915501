"""Incremental maintenance of staging and the marts as raw rows stream in.

Streaming deduplication keeps the *first* row and needs a lateness bound;
here the *latest* delivery must win with no bound.  So each micro-batch is
merged into stored tables with ``foreachBatch``:

1. Staging (partitioned by measured date) is upserted: only the dates the
   batch touches are read and rewritten.
2. Each touched date's contribution to the dimensions (best attribute set
   per station, observed parameter/unit pairs) is recomputed; the dimensions
   are aggregates over the small contribution tables, never over staging.
3. Place and unit attributes reach back in time, so when a dimension row
   changes, the daily mart is recomputed for the batch's dates plus every
   date on which a changed station or parameter occurs (looked up in the
   contribution tables); with ``rebuild_on_dimension_change=True`` every
   date is rebuilt instead.
4. The moving averages of the cities whose daily rows changed (before or
   after the refresh), and the league table (one row per city), are
   rewritten.

All writes are deterministic functions of the rows read so far, so a
replayed batch rewrites the same contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.functions import utc_date
from aqspark.operators import marts, staging, star
from aqspark.operators.air_maps import station_nowcast
from aqspark.operators.sizing import bounded_broadcast, materialize
from aqspark.plans.models import replace_dates, write_by_date
from aqspark.schemas import DAILY_COLUMNS, MOVING_AVERAGE_COLUMNS, RANKING_COLUMNS, STAGING_COLUMNS
from aqspark.streaming.storage import read_if_exists


class IncrementalModels:
    """Stored staging, dimensions and marts under ``root``, kept equal to
    the batch models over all raw rows merged so far."""

    def __init__(self, spark: SparkSession, root: str, as_of: str | dt.date | None = None,
                 marts_wanted: tuple[str, ...] = ("daily",),
                 rebuild_on_dimension_change: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.marts_wanted = marts_wanted
        self.rebuild_on_dimension_change = rebuild_on_dimension_change

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ----------------------------------------------------------- staging
    def upsert_staging(self, raw_rows: DataFrame) -> DataFrame:
        """Merge raw rows into staging; returns the touched dates."""
        incoming = staging.valid_readings(raw_rows)
        existing = read_if_exists(self.spark, self.path("staging"))
        new_dates = incoming.select(utc_date("measured_at").alias("measured_date"))
        if existing is None:
            merged = staging.with_reading_columns(staging.latest_per_reading(incoming))
            touched = new_dates.distinct()
        else:
            null_key_dates = existing.where(F.col("measurement_id").isNull()).select("measured_date")
            touched = new_dates.unionByName(null_key_dates).distinct()
            base = existing.join(F.broadcast(touched), "measured_date", "left_semi")
            merged = staging.merge_latest(base, incoming)
        touched = materialize(touched)
        replace_dates(materialize(merged), self.path("staging"), touched, large=True)
        return touched

    def staging(self) -> DataFrame:
        return self.spark.read.parquet(self.path("staging")).select(*STAGING_COLUMNS)

    # -------------------------------------------------------- dimensions
    def refresh_contributions(self, touched: DataFrame) -> None:
        stg = self.staging().join(F.broadcast(touched), "measured_date", "left_semi")
        loc = (stg.where(F.col("location_id").isNotNull())
               .select("measured_date", "location_id", "location_name", "city", "country_code", "latitude", "longitude")
               .distinct()
               .groupBy("measured_date", "location_id")
               .agg(F.min(star.station_choice_order()).alias("s")))
        pol = stg.select("measured_date", "parameter", "unit").distinct()
        replace_dates(materialize(loc), self.path("contrib_locations"), touched, small_per_date=True)
        replace_dates(materialize(pol), self.path("contrib_pollutants"), touched, small_per_date=True)

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        loc_c = read_if_exists(self.spark, self.path("contrib_locations"))
        pol_c = read_if_exists(self.spark, self.path("contrib_pollutants"))
        chosen = loc_c.groupBy("location_id").agg(F.min("s").alias("s"))
        locations = star.dim_location(chosen.select(
            "location_id", "s.location_name", "s.city", "s.country_code", "s.latitude", "s.longitude"))
        pollutants = star.dim_pollutant(pol_c.select("parameter", "unit"))
        return materialize(locations), materialize(pollutants)

    def _changed_keys(self, name: str, new: DataFrame, key: str) -> DataFrame | None:
        """Keys whose dimension row differs from the stored version (all
        keys when nothing is stored); None when nothing changed."""
        old = read_if_exists(self.spark, self.path(name))
        if old is None:
            changed = new.select(key)
        else:
            changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select(key)
        changed = materialize(changed.distinct())
        return None if changed.isEmpty() else changed

    def store_dimensions(self, locations: DataFrame, pollutants: DataFrame) -> None:
        """Record the dimensions the marts now reflect.  Written last in a
        micro-batch, so a batch that fails earlier sees the same changes
        again when it is retried."""
        locations.write.mode("overwrite").parquet(self.path("dim_location"))
        pollutants.write.mode("overwrite").parquet(self.path("dim_pollutant"))

    def affected_dates(self, touched: DataFrame, locations: DataFrame,
                       pollutants: DataFrame) -> tuple[DataFrame, bool]:
        """Dates whose daily rows may change, and whether that is all dates."""
        stations = self._changed_keys("dim_location", locations, "location_id")
        parameters = self._changed_keys("dim_pollutant", pollutants, "parameter")
        if stations is None and parameters is None:
            return touched, False
        if self.rebuild_on_dimension_change:
            return touched, True
        dates = touched
        if stations is not None:
            contrib = self.spark.read.parquet(self.path("contrib_locations"))
            dates = dates.unionByName(contrib.join(bounded_broadcast(stations), "location_id", "left_semi")
                                      .select("measured_date"))
        if parameters is not None:
            contrib = self.spark.read.parquet(self.path("contrib_pollutants"))
            hit = contrib.join(F.broadcast(parameters),
                               contrib["parameter"].eqNullSafe(parameters["parameter"]), "left_semi")
            dates = dates.unionByName(hit.select("measured_date"))
        return materialize(dates.distinct()), False

    # ------------------------------------------------------------- marts
    def refresh_daily(self, touched: DataFrame, rebuild_all: bool,
                      locations: DataFrame, pollutants: DataFrame) -> DataFrame:
        stg = self.staging()
        if not rebuild_all:
            stg = stg.join(F.broadcast(touched), "measured_date", "left_semi")
        fct = star.fct_measurements(stg, bounded_broadcast(locations), bounded_broadcast(pollutants))
        fresh = materialize(marts.agg_city_daily(fct))
        if rebuild_all:
            write_by_date(fresh, self.path("daily"), small_per_date=True)
        else:
            replace_dates(fresh, self.path("daily"), touched, small_per_date=True)
        return fresh

    def daily(self) -> DataFrame:
        return self.spark.read.parquet(self.path("daily")).select(*DAILY_COLUMNS)

    def refresh_moving_average(self, changed_cities: DataFrame | None, rebuild_all: bool) -> None:
        daily = self.daily()
        stored = read_if_exists(self.spark, self.path("moving_average"))
        if rebuild_all or stored is None or changed_cities is None:
            result = marts.moving_average(daily)
        else:
            cities = changed_cities
            touched_series = marts.moving_average(
                daily.join(F.broadcast(cities), daily["city"].eqNullSafe(cities["city"]), "left_semi"))
            kept = stored.join(F.broadcast(cities), stored["city"].eqNullSafe(cities["city"]), "left_anti")
            result = kept.select(*MOVING_AVERAGE_COLUMNS).unionByName(touched_series)
        materialize(result).write.mode("overwrite").parquet(self.path("moving_average"))

    def refresh_ranking(self) -> None:
        ranking = materialize(marts.city_ranking(self.daily(), self.as_of))
        ranking.write.mode("overwrite").parquet(self.path("city_ranking"))

    # ------------------------------------------------------------ driver
    def apply(self, raw_rows: DataFrame, batch_id: int | None = None) -> None:
        """Fold one micro-batch of raw rows into every stored table."""
        if raw_rows.isEmpty():
            return
        touched = self.upsert_staging(raw_rows)
        if self.marts_wanted == ():
            return
        self.refresh_contributions(touched)
        locations, pollutants = self.dimensions()
        dates, rebuild_all = self.affected_dates(touched, locations, pollutants)
        before = None
        stored_moving = read_if_exists(self.spark, self.path("moving_average"))
        if "moving_average" in self.marts_wanted and stored_moving is not None and not rebuild_all:
            # Cities shown on the affected dates before this batch; the
            # moving-average table is written after the daily mart, so it
            # still holds them if an earlier attempt of this batch failed.
            before = materialize(stored_moving.join(F.broadcast(dates), "measured_date", "left_semi")
                                 .select("city").distinct())
        fresh = self.refresh_daily(dates, rebuild_all, locations, pollutants)
        if "moving_average" in self.marts_wanted:
            changed = None
            if before is not None:
                after = fresh.where(F.col("parameter") == "pm25").select("city")
                changed = materialize(before.unionByName(after).distinct())
            self.refresh_moving_average(changed, rebuild_all)
        if "city_ranking" in self.marts_wanted:
            self.refresh_ranking()
        self.store_dimensions(locations, pollutants)

    def read(self, name: str, columns=None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if name == "staging":
            columns = columns or STAGING_COLUMNS
        elif name == "daily":
            columns = columns or DAILY_COLUMNS
        elif name == "moving_average":
            columns = columns or MOVING_AVERAGE_COLUMNS
        elif name == "city_ranking":
            columns = columns or RANKING_COLUMNS
        return df.select(*columns) if columns else df


class IncrementalNowcast:
    """Stored NowCasts under ``root``, kept equal to those of all raw rows
    merged so far.  A late or corrected reading renews those of its own date and
    of the next, which its twelve hours reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.models = IncrementalModels(spark, root, marts_wanted=())

    def apply(self, raw_rows: DataFrame, batch_id: int | None = None) -> None:
        if raw_rows.isEmpty():
            return
        touched = self.models.upsert_staging(raw_rows)
        around = lambda *days: touched.select(F.explode(F.array(*(F.date_add("measured_date", d) for d in days)))
                                              .alias("measured_date")).distinct()
        dates = materialize(around(0, 1))
        stg = self.models.staging().join(F.broadcast(around(-1, 0, 1)), "measured_date", "left_semi")
        fresh = station_nowcast(stg).withColumn("measured_date", utc_date("nowcast_at"))
        replace_dates(materialize(fresh.join(F.broadcast(dates), "measured_date", "left_semi")),
                      self.models.path("nowcast"), dates, small_per_date=True)

    def read(self) -> DataFrame:
        return self.models.read("nowcast").drop("measured_date")


def start_model_refresh(raw_stream: DataFrame, models: IncrementalModels | IncrementalNowcast, checkpoint: str,
                        processing_time: str | None = None):
    """Fold a stream of raw rows into ``models`` after every micro-batch."""
    writer = (raw_stream.writeStream
              .foreachBatch(lambda df, bid: models.apply(df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()
