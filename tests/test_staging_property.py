"""Staging equals a brute-force restatement on random small tables."""

import datetime as dt
import hashlib
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from aqspark.operators import staging
from tests.rows import raw_frame

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 3, 1, tzinfo=UTC)

row = st.tuples(
    st.sampled_from([BASE + dt.timedelta(minutes=m) for m in (0, 15, 30)]),        # ingested_at
    st.sampled_from(["A", "B"]),                                                   # city
    st.sampled_from(["AA", None]),                                                 # country_code
    st.sampled_from([None, 1, 2]),                                                 # location_id
    st.sampled_from(["North", None]),                                              # location_name
    st.sampled_from([10.5, None]),                                                 # latitude
    st.just(-20.25),                                                               # longitude
    st.sampled_from([None, 1, 2]),                                                 # sensor_id
    st.sampled_from(["pm25", " PM25\t", "no2", None]),                             # parameter
    st.sampled_from([None, float("nan"), -1.0, 0.0, 1.5, 2.5]),                    # value
    st.sampled_from(["µg/m³", " ppm ", None]),                                     # unit
    st.sampled_from([None, BASE - dt.timedelta(hours=1), BASE - dt.timedelta(hours=2)]),  # measured_at
)


def _norm(text):
    return None if text is None else text.strip(" \t").lower()


def _brute_force(rows):
    valid = []
    for r in rows:
        value, measured_at, sensor = r[9], r[11], r[7]
        if value is None or math.isnan(value) or value < 0 or measured_at is None or sensor is None:
            continue
        valid.append(r[:8] + (_norm(r[8]), value, _norm(r[10]), measured_at))
    groups = {}
    for r in valid:
        key = None if r[8] is None else (r[7], r[11], r[8])
        groups.setdefault(key, []).append(r)

    def order(r):
        tail = tuple((v is None, v if v is not None else 0) for v in r)
        return (-r[0].timestamp(), -r[9], r[1], r[3] is None) + tail

    out = set()
    for key, members in groups.items():
        w = min(members, key=order)
        if key is None:
            mid = None
        else:
            text = f"{w[7]}|{w[11].astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S')}+00|{w[8]}"
            mid = hashlib.md5(text.encode()).hexdigest()
        out.add((w[7], w[8], w[9], w[1], w[3], w[2], w[4], w[5], w[10], mid))
    return out


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_staging_matches_brute_force(spark, rows):
    got = {(r.sensor_id, r.parameter, r.value, r.city, r.location_id, r.country_code, r.location_name,
            r.latitude, r.unit, r.measurement_id)
           for r in staging.stg_measurements(raw_frame(spark, rows)).collect()}
    assert got == _brute_force(rows)
