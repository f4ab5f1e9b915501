"""Runnable jobs: each takes a session and the folder holding the landed
tables and returns the job's result as a DataFrame.

These are the library's entry points for schedulers and notebooks.  Jobs that
need intermediate storage (staging, stream checkpoints, stored marts) write
under a fresh folder of the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.operators import air_maps, comparison, forecast, harvest, harvest_audit, history, marts, quality, staging, star
from aqspark.operators import pollution_events as smog
from aqspark.operators.sizing import materialize
from aqspark.plans import model_tests, models, repair, sinks
from aqspark.plans.star import build_star, shared_star
from aqspark.schemas import DAILY_COLUMNS, MESSAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STAGING_COLUMNS
from aqspark.session import run_folder, scratch_folder
from aqspark.sources import messages, pages
from aqspark.sources.tables import read_raw, read_table, table_path
from aqspark.streaming import alerts
from aqspark.streaming import harvest as harvest_streaming
from aqspark.streaming import ingest
from aqspark.streaming import sources as streaming_sources
from aqspark.streaming.models import IncrementalModels, IncrementalNowcast, start_model_refresh

#: Reference date of the thirty-day league table in the default jobs.
RANKING_AS_OF = "2025-04-10"


def _daily(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return marts.agg_city_daily(shared_star(spark, data_dir, **kw).fct)


# ------------------------------------------------------------------ models

def stg_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid delivery of every reading."""
    return staging.stg_measurements(read_raw(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known station."""
    return star.dim_location(staging.stg_measurements(read_raw(spark, data_dir)))


def dim_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed parameter/unit pairs with catalogue attributes."""
    return star.dim_pollutant(staging.stg_measurements(read_raw(spark, data_dir)))


def fct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings tested against WHO limits."""
    return shared_star(spark, data_dir).fct


def fct_measurements_unit_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact joined to pollutants on parameter and unit: one row per reading."""
    return shared_star(spark, data_dir, match_unit=True).fct


def agg_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics and PM2.5 risk per city and pollutant."""
    return _daily(spark, data_dir)


def agg_city_daily_unit_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart on the unit-matched fact."""
    return _daily(spark, data_dir, match_unit=True)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 7- and 3-row moving averages, change and trend per city."""
    return marts.moving_average(_daily(spark, data_dir))


def moving_average_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 moving averages over calendar days."""
    return marts.moving_average(_daily(spark, data_dir), calendar=True)


def moving_average_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest moving-average row per city."""
    return marts.moving_average_kpis(marts.moving_average(_daily(spark, data_dir)))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average series of the default cities and dates."""
    return marts.city_trend(marts.moving_average(_daily(spark, data_dir)))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day PM2.5 league table."""
    return marts.city_ranking(_daily(spark, data_dir), RANKING_AS_OF)


def city_ranking_latest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table labelled with each city's latest daily label."""
    return marts.city_ranking(_daily(spark, data_dir), RANKING_AS_OF, label="latest")


def city_ranking_worst_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table labelled with each city's worst band."""
    return marts.city_ranking(_daily(spark, data_dir), RANKING_AS_OF, label="worst")


def top_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most polluted cities of the league table."""
    return marts.top_polluted_cities(
        marts.city_ranking(_daily(spark, data_dir), RANKING_AS_OF))


def exposure_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 risk score and label per city."""
    return marts.exposure_risk_score(_daily(spark, data_dir))


def city_risk_band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per city in each PM2.5 risk band."""
    return marts.city_risk_band_days(marts.exposure_risk_score(_daily(spark, data_dir)))


def hourly_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of every parameter per city."""
    return marts.hourly_city_means(shared_star(spark, data_dir).fct)


def temperature_pm25_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature and PM2.5 means per city, paired."""
    return marts.temperature_pm25_pairs(shared_star(spark, data_dir).fct)


def temperature_pm25_pairs_all_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs built on a staging that keeps negative readings."""
    return marts.temperature_pm25_pairs(
        shared_star(spark, data_dir, min_value=None).fct)


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature/PM2.5 Pearson correlation per city."""
    return marts.series_correlation(
        marts.temperature_pm25_pairs(shared_star(spark, data_dir).fct))


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily median and 95th percentile per city and pollutant."""
    return marts.daily_percentiles(shared_star(spark, data_dir).fct)


def daily_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile per city and pollutant."""
    return marts.daily_percentiles_approx(shared_star(spark, data_dir).fct)


# ---------------------------------------------------------- quality reports

def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per poll cycle and city, with per-cycle totals."""
    return quality.ingest_counts(read_raw(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day and city: rows failing each staging rule and repeats."""
    return quality.raw_quality_report(read_raw(spark, data_dir))


def replay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct values and span per reading."""
    return quality.replay_profile(quality.reading_summary(read_raw(spark, data_dir)))


def value_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings corrected between deliveries."""
    return quality.value_corrections(quality.reading_summary(read_raw(spark, data_dir)))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings first delivered more than 20 hours late."""
    return quality.late_readings(quality.reading_summary(read_raw(spark, data_dir)))


def ingest_lag_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-delivery lag per city and day."""
    return quality.ingest_lag_by_city(quality.reading_summary(read_raw(spark, data_dir)))


def ingest_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lag quantiles per city."""
    return quality.ingest_lag_quantiles_approx(quality.reading_summary(read_raw(spark, data_dir)))


def distinct_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and estimated distinct readings per city and day."""
    return quality.distinct_readings_approx(read_raw(spark, data_dir))


def sensor_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly completeness per sensor and day."""
    return quality.sensor_daily_coverage(staging.stg_measurements(read_raw(spark, data_dir)))


def station_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with more than one attribute set."""
    return quality.station_attribute_conflicts(staging.stg_measurements(read_raw(spark, data_dir)))


def parameter_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters observed in several units."""
    return quality.parameter_unit_conflicts(
        star.dim_pollutant(staging.stg_measurements(read_raw(spark, data_dir))))


def unknown_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged parameters outside the catalogue."""
    return quality.unknown_parameters(staging.stg_measurements(read_raw(spark, data_dir)))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours above the WHO limit per station."""
    return quality.exceedance_episodes(staging.stg_measurements(read_raw(spark, data_dir)))


def distinct_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries without exact repeats."""
    return quality.distinct_raw_deliveries(read_raw(spark, data_dir))


# ------------------------------------------------------------------ harvest

def _pages(spark: SparkSession, data_dir: str):
    return (pages.location_results(read_table(spark, data_dir, "location_pages")),
            pages.sensor_results(read_table(spark, data_dir, "sensor_pages")),
            pages.measurement_results(read_table(spark, data_dir, "measurement_pages")))


def location_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed station listings, one row per listed station."""
    return pages.location_results(read_table(spark, data_dir, "location_pages"))


def sensor_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sensor lists, one row per station sensor."""
    return pages.sensor_results(read_table(spark, data_dir, "sensor_pages"))


def measurement_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed measurement pages, one row per reading result."""
    return pages.measurement_results(read_table(spark, data_dir, "measurement_pages"))


def stations_near_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-city pairs within 25 km."""
    return harvest.stations_near_cities(location_results(spark, data_dir),
                                        read_table(spark, data_dir, "city_centres"))


def nearest_stations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest stations of each city."""
    return harvest.nearest_stations_per_city(stations_near_cities(spark, data_dir))


def allowed_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors on the parameter allow-list."""
    return harvest.allowed_sensors(sensor_results(spark, data_dir))


def station_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, sensor and reading hierarchy joined per cycle."""
    return harvest.station_sensor_readings(*_pages(spark, data_dir))


def lookback_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading results inside the 20-hour lookback of their cycle."""
    return harvest.lookback_readings(measurement_results(spark, data_dir))


def harvest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poller output: flat reading records per harvest cycle, published as one
    JSON message each."""
    folder = run_folder(spark, "harvest")
    harvest.harvest_readings(*_pages(spark, data_dir),
                             read_table(spark, data_dir, "city_centres")).write.parquet(f"{folder}/readings")
    readings = spark.read.parquet(f"{folder}/readings")
    sinks.publish_messages(messages.encode_messages(readings), path=f"{folder}/topic")
    return readings


# ----------------------------------------------------------------- messages

def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows encoded as JSON payloads and published; returns the topic."""
    topic = run_folder(spark, "encode_messages") + "/topic"
    sinks.publish_messages(messages.encode_messages(read_raw(spark, data_dir)), path=topic)
    return spark.read.parquet(topic).select("payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic payloads decoded into raw columns with a bad flag."""
    return messages.decode_messages(read_table(spark, data_dir, "topic_messages"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot be decoded."""
    return messages.quarantine_bad_messages(read_table(spark, data_dir, "topic_messages"))


def skip_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records without deletion markers."""
    return messages.skip_tombstones(read_table(spark, data_dir, "topic_messages"))


# ------------------------------------------------------ stored-table jobs

#: Where the stored models are registered.
MODEL_DATABASE = "air_quality"
#: Default cutoff of the batch upsert and range of the daily backfill.
MERGE_CUTOFF = "2025-03-20T00:00:00Z"
BACKFILL_RANGE = ("2025-03-05", "2025-03-07")


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse run: store all eight models as named tables; returns the
    stored city ranking."""
    return models.build_models(spark, read_raw(spark, data_dir), run_folder(spark, "build_models"),
                               RANKING_AS_OF, MODEL_DATABASE)


def merge_staging_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage deliveries before the cutoff, then upsert the later ones into
    the stored staging table; returns the merged table."""
    raw = read_raw(spark, data_dir)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
    path = scratch_folder(spark, "merge_staging") + "/stg_measurements"
    models.write_by_date(staging.stg_measurements(raw.where(F.col("ingested_at") < cutoff)), path,
                         large=True)
    models.merge_into_staging(spark, path, raw.where(F.col("ingested_at") >= cutoff))
    return models.read_by_date(spark, path, STAGING_COLUMNS)


def backfill_daily_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily mart, recompute a date range in place and return the
    stored rows of that range."""
    folder = scratch_folder(spark, "backfill_daily")
    s = shared_star(spark, data_dir)
    mart = f"{folder}/agg_city_daily"
    models.write_by_date(marts.agg_city_daily(s.fct), mart, small_per_date=True)
    start, end = BACKFILL_RANGE
    models.backfill_daily(s.fct, mart, start, end)
    stored = models.read_by_date(spark, mart, DAILY_COLUMNS)
    return stored.where(F.col("measured_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def distinct_raw_deliveries_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct raw rows as the named raw table, in place of its
    earlier version; the landed files stay as they are."""
    return models.store_table(distinct_raw_deliveries(spark, data_dir), f"{MODEL_DATABASE}.air_readings",
                              run_folder(spark, "compact_raw"))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each topic's good records to its own table; rows per topic."""
    return sinks.route_by_topic(read_table(spark, data_dir, "topic_messages"), run_folder(spark, "route_topics"))


def evolve_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land decoded messages, adding new JSON fields as nullable columns."""
    path = run_folder(spark, "evolve_raw") + "/air_readings"
    sinks.land_with_schema_evolution(read_table(spark, data_dir, "topic_messages"), path)
    return sinks.read_evolved_table(spark, path)


# ---------------------------------------------------------------- streams

#: Landed files that a micro-batch takes at most, so that a backlog is worked
#: off in steps.
FILES_PER_BATCH = 1000


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_sources.landed_stream(spark, table_path(data_dir, "topic_messages"), MESSAGE_SCHEMA,
                                            FILES_PER_BATCH)


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_sources.landed_stream(spark, table_path(data_dir, "air_readings"), RAW_SCHEMA,
                                            FILES_PER_BATCH)


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer stream: topic to raw table, with quarantine; returns the raw
    table after the landed topic is drained."""
    folder = run_folder(spark, "ingest")
    q = ingest.start_ingest(_messages_stream(spark, data_dir), f"{folder}/air_readings",
                            f"{folder}/quarantine", f"{folder}/_checkpoint")
    q.awaitTermination()
    return ingest.read_raw_table(spark, f"{folder}/air_readings")


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tombstone, bad and good counts per topic partition."""
    folder = run_folder(spark, "quarantine_counts")
    q = ingest.start_quarantine_counts(_messages_stream(spark, data_dir), f"{folder}/counts",
                                       f"{folder}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/counts")


def _refresh(spark: SparkSession, data_dir: str, job: str, wanted) -> IncrementalModels:
    folder = run_folder(spark, job)
    m = IncrementalModels(spark, folder, as_of=RANKING_AS_OF, marts_wanted=wanted)
    start_model_refresh(_raw_stream(spark, data_dir), m, f"{folder}/_checkpoint").awaitTermination()
    return m


def upsert_staging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging kept current as raw rows stream in (readings with an id)."""
    m = _refresh(spark, data_dir, "upsert_staging", ())
    return m.read("staging").where(F.col("measurement_id").isNotNull())


def refresh_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart kept current as raw rows stream in."""
    return _refresh(spark, data_dir, "refresh_daily", ("daily",)).read("daily")


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 moving averages kept current as raw rows stream in."""
    return _refresh(spark, data_dir, "stream_moving_average",
                    ("daily", "moving_average")).read("moving_average")


def stream_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table kept current as raw rows stream in."""
    return _refresh(spark, data_dir, "stream_city_ranking",
                    ("daily", "city_ranking")).read("city_ranking")


def stream_topic_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages to raw rows to the daily mart, in one stream."""
    folder = run_folder(spark, "topic_to_daily")
    m = IncrementalModels(spark, f"{folder}/models", marts_wanted=("daily",))
    q = ingest.start_ingest(_messages_stream(spark, data_dir), f"{folder}/air_readings",
                            f"{folder}/quarantine", f"{folder}/_checkpoint",
                            on_appended=lambda rows, bid: m.apply(rows, bid))
    q.awaitTermination()
    return m.read("daily")


def harvest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous poller drained over the landed pages; returns the
    published messages decoded back to reading records."""
    folder = run_folder(spark, "harvest_stream")
    landing = {"locations": table_path(data_dir, "location_pages"),
               "sensors": table_path(data_dir, "sensor_pages"),
               "measurements": table_path(data_dir, "measurement_pages")}
    centres = read_table(spark, data_dir, "city_centres")
    harvest_streaming.start_harvest(spark, landing, centres, f"{folder}/work", f"{folder}/topic",
                                    processing_time=None).awaitTermination()
    harvest_streaming.publish_open_cycles(spark, centres, f"{folder}/work", f"{folder}/topic")
    published = spark.read.parquet(f"{folder}/topic").select("payload")
    return messages.good_readings(messages.decode_messages(
        published.select(F.lit("readings").alias("topic"), F.lit(0).alias("topic_partition"),
                         F.lit(0).cast("bigint").alias("topic_offset"), "payload")))


# ------------------------------------------------------- further reports

def station_daily_exceedance_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours above the WHO limit per station, pollutant and day."""
    return quality.station_daily_exceedance_hours(staging.stg_measurements(read_raw(spark, data_dir)))


def city_pm25_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 per city and hour of day over all dates."""
    return marts.city_pm25_hourly_profile(shared_star(spark, data_dir, match_unit=True).fct)


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing hours in each station's series per parameter."""
    return quality.station_coverage_gaps(staging.stg_measurements(read_raw(spark, data_dir)))


# ------------------------------------------- comparisons and forecasts

#: First and last day of the default PM2.5 forecasts.
FORECAST_DAYS = ("2025-03-22", "2025-04-01")
#: When the daily figures that the restatement report looks back on came out.
PUBLISHED_AT = "2025-03-20T00:00:00Z"


def readings_in_standard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in µg/m³, tested against the WHO limits in that unit."""
    return comparison.readings_in_standard_units(staging.stg_measurements(read_raw(spark, data_dir)))


def sensor_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor beside the others of its city in the same hours."""
    s = shared_star(spark, data_dir)
    return comparison.sensor_peer_comparison(comparison.readings_in_standard_units(s.stg), s.locations)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with their position and latest daily PM2.5 mean."""
    s = shared_star(spark, data_dir)
    return comparison.station_map(s.stg, s.locations)


def revised_daily_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures that later deliveries added, removed or revised."""
    raw, instant = read_raw(spark, data_dir), F.lit(PUBLISHED_AT).cast("timestamp")
    before = F.col("measured_date") < F.lit(PUBLISHED_AT[:10]).cast("date")
    sides = [marts.agg_city_daily(build_star(spark, rows, scratch_folder(spark, "revised_figures")).fct.where(before))
             for rows in (raw.where(F.col("ingested_at") < instant), raw)]
    return comparison.revised_daily_figures(*sides)


def weather_adjusted_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 per city without the effect of temperature and humidity."""
    return comparison.weather_adjusted_pm25(staging.stg_with_frost(read_raw(spark, data_dir)))


def forecast_city_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each city's daily PM2.5 mean, beside the actual ones."""
    daily = materialize(_daily(spark, data_dir))
    return forecast.forecast_city_pm25(daily, *FORECAST_DAYS)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each station's name and position, stored as a named table."""
    return models.store_table(history.station_history(read_raw(spark, data_dir)),
                              f"{MODEL_DATABASE}.station_history", run_folder(spark, "station_history"))


def test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data tests on freshly stored models."""
    build_models(spark, data_dir)
    return model_tests.run_model_tests(spark, MODEL_DATABASE)


test_models.__test__ = False


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor requests with missing pages or results."""
    return harvest_audit.incomplete_fetches(sensor_results(spark, data_dir),
                                            read_table(spark, data_dir, "measurement_pages"))


def plan_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours that each sensor's next request must cover."""
    return harvest_audit.plan_harvest(location_results(spark, data_dir), sensor_results(spark, data_dir),
                                      read_table(spark, data_dir, "city_centres"), read_raw(spark, data_dir))


def recover_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings that only the topic holds to a copy of the raw table."""
    path = scratch_folder(spark, "recover_readings") + "/air_readings"
    read_raw(spark, data_dir).write.parquet(path)
    return repair.recover_lost_readings(spark, read_table(spark, data_dir, "topic_messages"), path)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on readings above their WHO limit, after all landed rows."""
    folder = run_folder(spark, "alerts")
    alerts.start_alerts(_raw_stream(spark, data_dir), f"{folder}/log", f"{folder}/_checkpoint").awaitTermination()
    return alerts.read_alerts(spark, f"{folder}/log")


#: The day that the default PM2.5 surface shows.
SURFACE_DAY = "2025-03-20"


def pm25_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """A day's PM2.5 on a fine grid around every city."""
    s = shared_star(spark, data_dir)
    return air_maps.pm25_surface(s.stg, s.locations, read_table(spark, data_dir, "city_centres"), SURFACE_DAY)


def pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional smog events: polluted hours of neighbouring stations joined."""
    s = shared_star(spark, data_dir)
    return smog.pollution_events(s.stg, s.locations)


def stream_station_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 NowCast per station, kept current as raw rows stream in."""
    folder = run_folder(spark, "nowcast")
    nowcast = IncrementalNowcast(spark, folder)
    start_model_refresh(_raw_stream(spark, data_dir), nowcast, f"{folder}/_checkpoint").awaitTermination()
    return nowcast.read()
