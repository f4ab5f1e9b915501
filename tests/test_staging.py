"""Staging rules on hand-built rows."""

import math

from pyspark.sql import functions as F

from aqspark.functions import measurement_id, normalize_code
from aqspark.operators import staging
from tests.rows import raw_frame, raw_row, ts


def test_latest_valid_delivery_wins(spark):
    rows = [
        raw_row(value=10.0, measured_at=ts(1, 10), ingested_at=ts(1, 11)),
        raw_row(parameter=" PM25 ", value=12.0, measured_at=ts(1, 10), ingested_at=ts(1, 11, 15)),
        raw_row(value=-1.0, measured_at=ts(1, 10), ingested_at=ts(1, 11, 30)),
        raw_row(value=0.0, measured_at=ts(1, 11), ingested_at=ts(1, 11, 30)),
        raw_row(value=None, measured_at=ts(1, 12), ingested_at=ts(1, 12, 15)),
        raw_row(sensor_id=None, value=5.0),
        raw_row(value=5.0, measured_at=None),
        raw_row(sensor_id=2, parameter="temperature", value=-3.5),
        raw_row(sensor_id=3, parameter=None, value=1.0, ingested_at=ts(1, 11)),
        raw_row(sensor_id=4, parameter=None, value=2.0, measured_at=ts(1, 9), ingested_at=ts(1, 11, 15)),
        raw_row(sensor_id=5, value=float("nan")),
    ]
    out = staging.stg_measurements(raw_frame(spark, rows)).collect()
    got = sorted((r.sensor_id, r.parameter, r.value) for r in out)
    assert got == [(1, "pm25", 0.0), (1, "pm25", 12.0), (4, None, 2.0)]
    kept = [r for r in out if r.value == 12.0][0]
    assert kept.measurement_id == "65659866b2bc8a87414cde3deb2a7dc0"
    assert kept.measured_hour == 10 and str(kept.measured_date) == "2024-01-01"
    assert [r.measurement_id for r in out if r.parameter is None] == [None]


def test_ties_break_on_value_then_city_then_station(spark):
    same = dict(measured_at=ts(1, 10), ingested_at=ts(1, 11))
    rows = [raw_row(value=3.0, city="B", **same), raw_row(value=3.0, city="A", location_id=None, **same),
            raw_row(value=3.0, city="A", location_id=9, **same), raw_row(value=1.0, city="A", **same)]
    out = staging.stg_measurements(raw_frame(spark, rows)).collect()
    assert [(r.value, r.city, r.location_id) for r in out] == [(3.0, "A", 9)]


def test_repeated_rows_change_nothing(spark):
    rows = [raw_row(value=float(i), ingested_at=ts(1, 11, i)) for i in range(5)]
    once = staging.stg_measurements(raw_frame(spark, rows)).collect()
    twice = staging.stg_measurements(raw_frame(spark, rows * 3).repartition(5)).collect()
    assert once == twice


def test_normalize_strips_unicode_white_space(spark):
    # Tab, no-break space, ideographic space and next-line around the code.
    df = spark.createDataFrame([("\t PM25　\u0085",), ("μg/m³ ",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_code("s")).collect()]
    assert got == ["pm25", "μg/m³", None]


def test_measurement_id_with_microseconds(spark):
    df = spark.createDataFrame([(1, "2024-01-01 10:00:00.000123", "pm25")], "s bigint, t string, p string")
    got = df.select(measurement_id("s", F.col("t").cast("timestamp"), "p")).first()[0]
    import hashlib
    assert got == hashlib.md5(b"1|2024-01-01 10:00:00.000123+00|pm25").hexdigest()


def test_negative_values_kept_without_lower_bound(spark):
    rows = [raw_row(parameter="temperature", value=-3.5), raw_row(sensor_id=2, value=float("nan"))]
    out = staging.stg_measurements(raw_frame(spark, rows), min_value=None).collect()
    assert [(r.parameter, r.value) for r in out] == [("temperature", -3.5)]
    assert not any(math.isnan(r.value) for r in out)


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [raw_row(value=1.0, measured_at=ts(1, 23)), raw_row(sensor_id=2, value=2.0, measured_at=ts(2, 0))]

    def run():
        out = staging.stg_measurements(raw_frame(spark, rows)).collect()
        return sorted((r.measurement_id, str(r.measured_date), r.measured_hour) for r in out)

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(h for _, _, h in utc) == [0, 23]
