"""Recovered readings, station versions, alerts and model tests."""

from aqspark.operators import harvest_audit, history
from aqspark.plans import model_tests, models, repair
from aqspark.schemas import MEASUREMENT_PAGE_SCHEMA, RAW_SCHEMA
from aqspark.sources.tables import read_raw, read_table
from aqspark.streaming import alerts
from tests.rows import raw_frame, raw_row, ts


def test_lost_readings_of_the_sample(spark, sf001, tmp_path):
    table, cut = str(tmp_path / "raw"), "sensor_id % 5 = 1"
    read_raw(spark, sf001).where(f"sensor_id is null or not {cut}").write.parquet(table)
    msgs = read_table(spark, sf001, "topic_messages")
    found = repair.recover_lost_readings(spark, msgs, table)
    assert found.where(cut).count() > 0
    assert repair.recover_lost_readings(spark, msgs, table).isEmpty()


def test_station_versions(spark):
    rows = [raw_row(ingested_at=ts(1, h), location_name=n, latitude=lat)
            for h, n, lat in ((1, "b", 1.0), (1, "a", None), (2, None, None), (3, "a", 2.0), (4, "a", float("nan")),
                              (5, "a", 1.0), (5, "a", 1.0))]
    rows += [raw_row(location_id=None, location_name="x"), raw_row(location_id=8, location_name=None, value=None)]
    got = sorted((r.location_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current, r.location_name, r.latitude)
                 for r in history.station_history(raw_frame(spark, rows)).collect())
    assert got == [(7, 1, 3, False, "a", 1.0), (7, 3, 5, False, "a", 2.0), (7, 5, None, True, "a", 1.0),
                   (8, 11, None, True, None, 10.5)]


def test_alerts_in_any_order_and_across_a_restart(spark, tmp_path):
    deliveries = [raw_row(value=20.0, ingested_at=ts(1, 11)), raw_row(value=25.0, ingested_at=ts(1, 11)),
                  raw_row(value=10.0, ingested_at=ts(1, 12)), raw_row(sensor_id=2, value=99.0),
                  raw_row(sensor_id=3, value=15.0), raw_row(sensor_id=4, parameter="co", value=99.0),
                  raw_row(sensor_id=5, value=9.0, ingested_at=ts(1, 13)), raw_row(sensor_id=5, value=30.0)]
    expected = {(1, 11, 25.0, True), (2, 11, 99.0, False), (5, 11, 30.0, True)}
    for name, order in (("forwards", deliveries), ("backwards", deliveries[::-1])):
        landing, log, ckpt = (str(tmp_path / name / x) for x in ("landing", "log", "ckpt"))
        for part in range(0, len(order), 2):
            raw_frame(spark, order[part:part + 2]).coalesce(1).write.mode("append").parquet(landing)
            stream = spark.readStream.schema(RAW_SCHEMA).parquet(landing)
            alerts.start_alerts(stream, log, ckpt).awaitTermination()
        alerts.start_alerts(spark.readStream.schema(RAW_SCHEMA).parquet(landing), log, ckpt).awaitTermination()
        got = alerts.read_alerts(spark, log).collect()
        assert {(r.sensor_id, r.alerted_at.hour, r.alert_value, r.withdrawn) for r in got} == expected
        events = [(r.sensor_id, r.event) for r in spark.read.parquet(log).orderBy("version").collect()]
        assert events.count((2, "raised")) == 1
        if name == "forwards":
            assert [e for s, e in events if s == 1] == ["raised", "withdrawn"]


def test_model_tests_count_every_failure(spark, tmp_path):
    rows = [raw_row(sensor_id=1), raw_row(sensor_id=2, parameter="no2", unit="ppm"),
            raw_row(sensor_id=3, parameter="no2"), raw_row(sensor_id=4, parameter=None), raw_row(sensor_id=5, location_id=None)]
    models.build_models(spark, raw_frame(spark, rows), str(tmp_path), "2024-01-20", "tested_models")
    spark.sql("SELECT * FROM tested_models.dim_location WHERE location_id <> 7").write.parquet(str(tmp_path / "fewer"))
    models.store_table(spark.read.parquet(str(tmp_path / "fewer")), "tested_models.dim_location", str(tmp_path / "second"))
    results = model_tests.run_model_tests(spark, "tested_models").collect()
    failed = {(r.model, r.column_name, r.test): r.failures for r in results if not r.passed}
    assert len(results) == 14
    assert failed == {("stg_measurements", "measurement_id", "not_null"): 1, ("fct_measurements", "measurement_id", "not_null"): 1,
                      ("dim_pollutant", "parameter", "not_null"): 1, ("dim_pollutant", "parameter", "unique"): 1,
                      ("fct_measurements", "measurement_id", "unique"): 2, ("agg_city_daily", "city", "not_null"): 1,
                      ("moving_average", "city", "not_null"): 1, ("city_ranking", "city", "not_null"): 1,
                      ("fct_measurements", "location_id", "relationships"): 6}


def test_incomplete_fetches(spark):
    sensors = spark.createDataFrame([(ts(1, 1), s, "pm25") for s in (1, 2, 3, 4, 4, None)] + [(ts(1, 1), 9, "um003")],
                                    "cycle_at timestamp, sensor_id bigint, parameter_name string")
    reading = (1.0, None)
    pages = [(1, 1, "3", 2), (1, 2, "3", 1), (2, 1, "5", 2), (2, 1, ">9", 4), (3, 1, None, 0), (9, 1, "5", 0)]
    landed = spark.createDataFrame([(i, ts(1, 1), s, p, (found,), [reading] * n if n else None)
                                    for i, (s, p, found, n) in enumerate(pages)], MEASUREMENT_PAGE_SCHEMA)
    got = {(r.sensor_id, r.pages, r.received, r.expected) for r in harvest_audit.incomplete_fetches(sensors, landed).collect()}
    assert got == {(2, 1, 4, 5), (4, 0, 0, None)}
