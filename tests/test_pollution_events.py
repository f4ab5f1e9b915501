import datetime as dt
import math
import random

from aqspark import jobs
from aqspark.operators import pollution_events as smog
from aqspark.operators.pollution_events import pollution_events
from aqspark.operators.star import dim_location
from aqspark.operators.staging import stg_measurements
from aqspark.sources.tables import read_raw

START = dt.datetime(2025, 3, 1)


def _distance(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in place) for place in (a, b))
    half = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(half))


def _brute_force(levels, places):
    """Events by comparing every polluted hour with every other one."""
    hours = [k for k, v in levels.items() if round(v, 8) > 55]
    near = {(a, b) for a in places for b in places if a == b or (
        all(x is not None and not math.isnan(x) for x in places[a] + places[b])
        and _distance(places[a], places[b]) <= 25000)}
    left, events = set(hours), []
    while left:
        event = stack = [left.pop()]
        event = set(event)
        while stack:
            at = stack.pop()
            linked = {h for h in left if (at[0], h[0]) in near and abs(at[1] - h[1]) <= dt.timedelta(hours=1)}
            left -= linked
            event |= linked
            stack += linked
        first = min((t, s) for s, t in event)
        events.append((*first, max(t for _, t in event), len({s for s, _ in event}), len(event),
                       round(max(levels[h] for h in event), 6)))
    return sorted(events)


def _rows(df):
    return sorted((r.event_start, r.first_location_id, r.event_end, r.stations, r.station_hours,
                   round(r.peak_level, 6)) for r in df.collect())


def _levels(stg):
    rows = stg.where("parameter = 'pm25' and location_id is not null").groupBy("location_id", "measured_at") \
        .avg("value").collect()
    return {(r[0], r[1]): r[2] for r in rows}


def test_hours_join_in_space_and_time(spark):
    places = {1: (50.0, 8.0), 2: (50.2, 8.0), 3: (50.4, 8.0), 4: (None, 8.0), 5: (math.nan, 8.0), 6: (50.0, 8.0)}
    # Station, minutes after the start, level.
    rows = [(1, 0, 60.0), (1, 60, 70.0), (2, 120, 80.0), (3, 180, 56.0), (3, 300, 56.0), (4, 0, 99.0), (4, 60, 99.0),
            (5, 0, 99.0), (6, 1500, 55.0), (6, 1600, 55.1), (1, 1661, 90.0), (2, 1660, 58.0), (2, 1720, 58.0),
            (1, 240, 55.000000001), (None, 0, 99.0)]
    stg = spark.createDataFrame([(s, START + dt.timedelta(minutes=m), v, "pm25") for s, m, v in rows]
                                + [(1, START + dt.timedelta(hours=9), 99.0, "no2")],
                                "location_id long, measured_at timestamp, value double, parameter string")
    locations = spark.createDataFrame([(k, *v) for k, v in places.items()],
                                      "location_id long, latitude double, longitude double")
    found = _rows(pollution_events(stg, locations))
    assert found == _brute_force(_levels(stg), places)
    assert (START, 1, START + dt.timedelta(hours=3), 3, 4, 80.0) in found
    assert pollution_events(stg.limit(0), locations).count() == 0


def _frames(spark, places, rows):
    stg = spark.createDataFrame([(s, START + dt.timedelta(minutes=m), v, "pm25") for s, m, v in rows],
                                "location_id long, measured_at timestamp, value double, parameter string")
    return stg, spark.createDataFrame([(k, *v) for k, v in places.items()],
                                      "location_id long, latitude double, longitude double")


def test_scattered_stations_agree_with_comparing_all_hours(spark):
    dice = random.Random(3)
    places = {k: (lat + dice.uniform(-0.6, 0.6), (lon + dice.uniform(-0.6, 0.6) * wide + 180) % 360 - 180)
              for k, (lat, lon, wide) in enumerate([(0.0, 0.0, 1), (-48.0, 180.0, 1.5), (89.3, 20.0, 90)] * 30)}
    rows = [(s, 60 * h + dice.choice((0, 0, 20)), dice.uniform(56, 90))
            for s in places for h in dice.sample(range(120), 9)]
    stg, locations = _frames(spark, places, rows)
    found = _rows(pollution_events(stg, locations))
    assert len(found) > 50 and found == _brute_force(_levels(stg), places)


def test_a_crowded_city_does_not_link_all_pairs_of_stations(spark, monkeypatch):
    places = {k: (50 + k % 20 / 100, 8 + k // 20 / 100) for k in range(400)}
    stg, locations = _frames(spark, places, [(s, 60 * h, 60.0) for s in places for h in (0, 1, 5)])
    links, components = [], smog.connected_components
    monkeypatch.setattr(smog, "connected_components", lambda edges: links.append(edges.count()) or components(edges))
    assert [r[3:5] for r in _rows(pollution_events(stg, locations))] == [(400, 800), (400, 400)]
    assert sum(links) < 2 * len(places)


def test_sample_tables_agree_with_comparing_all_hours(spark, sf0001):
    stg = stg_measurements(read_raw(spark, sf0001)).checkpoint()
    places = {r.location_id: (r.latitude, r.longitude) for r in dim_location(stg).collect()}
    found = _rows(jobs.pollution_events(spark, sf0001))
    assert found and found == _brute_force(_levels(stg), places)
