"""Invariants of the stored models and jobs on the sample tables."""

import os

from pyspark.sql import functions as F

from aqspark.operators import marts, staging, star
from aqspark.plans import models
from aqspark.plans.star import build_star
from aqspark.sources.tables import read_raw


def test_keys_are_unique_and_counts_add_up(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001)
    s = build_star(spark, raw, str(tmp_path / "star"))
    ids = s.stg.where(F.col("measurement_id").isNotNull())
    assert ids.count() == ids.select("measurement_id").distinct().count()
    assert s.stg.where(F.col("measurement_id").isNull()).count() <= 1
    assert s.locations.count() == s.locations.select("location_id").distinct().count()
    daily = marts.agg_city_daily(s.fct)
    total = daily.agg(F.sum("measurement_count")).first()[0]
    assert total == marts.dated_pollutants(s.fct).count()
    matched = star.fct_measurements(s.stg, s.locations, s.pollutants, match_unit=True)
    assert matched.count() == s.stg.count()


def test_backfill_replaces_only_dates_in_range(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001)
    s = build_star(spark, raw, str(tmp_path / "star"))
    mart = str(tmp_path / "daily")
    models.write_by_date(marts.agg_city_daily(s.fct), mart, small_per_date=True)

    def files():
        out = {}
        for folder in os.listdir(mart):
            if folder.startswith("measured_date="):
                out[folder] = sorted(os.listdir(os.path.join(mart, folder)))
        return out

    before = files()
    models.backfill_daily(s.fct, mart, "2025-03-05", "2025-03-07")
    after = files()
    in_range = {f"measured_date=2025-03-0{d}" for d in (5, 6, 7)}
    assert set(before) == set(after)
    assert all(before[k] == after[k] for k in before if k not in in_range)
    assert any(before[k] != after[k] for k in in_range if k in before)
    stored = spark.read.parquet(mart).select(*marts.DAILY_KEYS, "measurement_count")
    fresh = marts.agg_city_daily(s.fct).select(*marts.DAILY_KEYS, "measurement_count")
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_build_models_exposes_every_model(spark, sf0001, tmp_path):
    ranking = models.build_models(spark, read_raw(spark, sf0001), str(tmp_path / "wh"), "2025-04-10",
                                  database="aq_models_test")
    assert ranking.count() > 0
    for name in models.MODEL_NAMES:
        stored = spark.table(f"aq_models_test.{name}").count()
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == stored
    stg = spark.table("aq_models_test.stg_measurements").select(*staging.STAGING_COLUMNS)
    assert stg.exceptAll(staging.stg_measurements(read_raw(spark, sf0001))).count() == 0
    s = build_star(spark, read_raw(spark, sf0001), str(tmp_path / "star"))
    pairs = spark.table("aq_models_test.temperature_pm25_pairs")
    assert pairs.count() == marts.temperature_pm25_pairs(s.fct).count()
