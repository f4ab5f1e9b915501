"""Distance join, nearest stations and the poller's record shape."""

import random

from aqspark.functions import great_circle_m
from aqspark.operators import harvest


def _stations(spark, points):
    return spark.createDataFrame([(i + 1, lat, lon) for i, (lat, lon) in enumerate(points)],
                                 "location_id bigint, latitude double, longitude double")


def _centres(spark, points):
    return spark.createDataFrame([(f"C{i}", lat, lon, "XX") for i, (lat, lon) in enumerate(points)],
                                 "city string, lat double, lon double, country string")


def test_radius_is_inclusive_great_circle(spark):
    got = harvest.stations_within(_stations(spark, [(0.22, 0.0), (0.23, 0.0)]),
                                  _centres(spark, [(0.0, 0.0)])).collect()
    assert [(r.location_id, round(r.distance_m)) for r in got] == [(1, 24463)]


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    centres = [(rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for _ in range(30)]
    centres += [(-17.74, 179.88), (89.95, 10.0), (-89.99, -170.0), (0.0, -179.99)]
    points = []
    for lat, lon in centres:
        for _ in range(40):
            dlat, dlon = rng.uniform(-0.5, 0.5), rng.uniform(-3, 3)
            la = max(-90.0, min(90.0, lat + dlat))
            lo = ((lon + dlon + 180.0) % 360.0) - 180.0
            points.append((la, lo))
    st, ce = _stations(spark, points), _centres(spark, centres)
    fast = {(r.location_id, r.city) for r in harvest.stations_within(st, ce).collect()}
    brute = st.crossJoin(ce).where(great_circle_m("latitude", "longitude", "lat", "lon") <= 25000.0)
    slow = {(r.location_id, r.city) for r in brute.collect()}
    assert fast == slow and len(slow) > 100


def test_nearest_k_ties_to_lower_id(spark):
    pairs = spark.createDataFrame([(i, "A", "XX", float(d)) for i, d in
                                   [(5, 10), (3, 10), (9, 1), (1, 50), (2, 20)]],
                                  "location_id bigint, city string, country string, distance_m double")
    got = harvest.nearest_stations_per_city(pairs, k=3).collect()
    assert [(r.station_rank, r.location_id) for r in got] == [(1, 9), (2, 3), (3, 5)]


def test_allow_list_is_exact(spark):
    sensors = spark.createDataFrame([(1, "pm25"), (2, "PM25"), (3, "pm2.5"), (4, None), (5, "humidity")],
                                    "sensor_id bigint, parameter_name string")
    assert [r.sensor_id for r in harvest.allowed_sensors(sensors).collect()] == [1, 5]


def test_harvest_keeps_lookback_and_values(spark):
    import datetime as dt
    utc = dt.timezone.utc
    cycle = dt.datetime(2025, 3, 5, 12, tzinfo=utc)
    listings = spark.createDataFrame([(1, cycle, 1, 10, "S", 0.1, 0.0), (2, cycle, 1, 10, "T", 0.1, 0.0)],
                                     "fetch_id bigint, cycle_at timestamp, page bigint, location_id bigint, "
                                     "name string, latitude double, longitude double")
    sensors = spark.createDataFrame([(cycle, 10, 100, "pm25", "µg/m³"), (cycle, 10, 101, "PM25", "x")],
                                    "cycle_at timestamp, location_id bigint, sensor_id bigint, "
                                    "parameter_name string, units string")
    readings = spark.createDataFrame([
        (cycle, 100, 1.0, cycle - dt.timedelta(hours=20)), (cycle, 100, 2.0, cycle - dt.timedelta(hours=21)),
        (cycle, 100, None, cycle), (cycle, 101, 3.0, cycle)],
        "cycle_at timestamp, sensor_id bigint, value double, measured_at timestamp")
    out = harvest.harvest_readings(listings, sensors, readings, _centres(spark, [(0.0, 0.0)])).collect()
    assert [(r.location_name, r.value, r.city) for r in out] == [("S", 1.0, "C0")]
