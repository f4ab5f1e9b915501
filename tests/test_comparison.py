"""Units, peers, revisions, weather and forecasts on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqspark import jobs
from aqspark.operators import air_maps, forecast, marts, staging, star
from tests.compare import diff
from tests.rows import raw_frame, raw_row, ts


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_day(spark, data_root, sample):
    daily = jobs.agg_city_daily(spark, f"{data_root}/{sample}").where("parameter = 'pm25'").checkpoint()
    rows = forecast.forecast_city_pm25(daily, *jobs.FORECAST_DAYS).collect()
    series = {}
    for r in daily.where("city is not null").collect():
        series.setdefault((r.city, r.country_code), {})[r.measured_date] = r.avg_value
    start = dt.date.fromisoformat(jobs.FORECAST_DAYS[0])
    known = {c for c, days in series.items() if min(days) < start}
    assert len(rows) == len({(r.city, r.country_code, r.measured_date) for r in rows}) == 11 * len(known)
    error = naive = 0.0
    for r in rows:
        days = series[r.city, r.country_code]
        assert r.actual == days.get(r.measured_date) and r.predicted >= 0
        if r.actual is not None:
            error += abs(r.predicted - r.actual)
            naive += abs(days[max(d for d in days if d < r.measured_date)] - r.actual)
    assert error <= 0.95 * naive


def test_forecast_ignores_later_days(spark, sf001):
    daily = jobs.agg_city_daily(spark, sf001).where("parameter = 'pm25'").checkpoint()
    day = F.lit("2025-03-26").cast("date")
    changed = daily.withColumn("avg_value", F.when(F.col("measured_date") >= day, F.col("avg_value") * 9 + 50)
                               .otherwise(F.col("avg_value")))
    until = [forecast.forecast_city_pm25(d, *jobs.FORECAST_DAYS).where(F.col("measured_date") <= day).drop("actual")
             for d in (daily, changed)]
    assert until[0].count() and until[0].exceptAll(until[1]).isEmpty()


def test_nowcast_follows_sudden_changes(spark):
    levels = {1: 20.0, 2: 10.0, 5: 0.0, 6: 0.0}
    rows = [raw_row(sensor_id=s, value=v, measured_at=ts(1, h)) for h, v in levels.items() for s in (1, 2)]
    got = {r.nowcast_at.hour: (round(r.nowcast, 2), r.hours, r.risk_score)
           for r in air_maps.station_nowcast(staging.stg_measurements(raw_frame(spark, rows))).collect()}
    assert got[2] == (13.33, 2, 1) and got[3] == (13.33, 2, 1)
    assert 4 not in got and set(got) == {2, 3, 6, 7}
    # Hours 6, 5, 2 and 1 weigh 1, 1/2, 1/16 and 1/32.
    assert got[6] == (round((10 / 16 + 20 / 32) / (1 + 1 / 2 + 1 / 16 + 1 / 32), 2), 4, 1)


def test_surface_across_the_meridian(spark):
    rows = [raw_row(sensor_id=1, location_id=1, latitude=10.0, longitude=-179.95, value=10.0),
            raw_row(sensor_id=2, location_id=2, latitude=10.0, longitude=179.95, value=30.0),
            raw_row(sensor_id=3, location_id=3, latitude=None, value=90.0)]
    stg = staging.stg_measurements(raw_frame(spark, rows))
    centres = spark.createDataFrame([("A", 10.0, 179.99, "AA")], "city string, lat double, lon double, country string")
    got = {(r.lat_e2, r.lon_e2): (r.pm25, r.stations)
           for r in air_maps.pm25_surface(stg, star.dim_location(stg), centres, "2024-01-01").collect()}
    assert got[1000, 18000] == (pytest.approx(20.0), 2) and got[1000, -17995] == (pytest.approx(10.0, abs=1e-4), 2)
    assert got[1000, 17977][1] == 1 and (1000, -18000) not in got
