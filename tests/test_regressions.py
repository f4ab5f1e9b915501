"""Cases in which rows were once lost, kept too long or read differently."""

import datetime as dt
import json

from aqspark.functions.expressions import measurement_id, parse_instant, utc_date, utc_hour
from aqspark.operators import marts, staging, star
from aqspark.plans.models import merge_into_staging, write_by_date
from aqspark.schemas import MESSAGE_SCHEMA
from aqspark.streaming.ingest import read_raw_table, start_ingest
from aqspark.streaming.models import IncrementalModels
from aqspark.streaming.sources import landed_stream
from tests.rows import raw_frame, raw_row, ts


def landed(spark, payloads):
    """Made-up messages."""
    now = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([("t", 0, i, now, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def drained(spark, source, folder, checkpoint):
    start_ingest(landed_stream(spark, str(source), MESSAGE_SCHEMA), f"{folder}/raw", f"{folder}/bad",
                 str(checkpoint)).awaitTermination()
    return read_raw_table(spark, f"{folder}/raw")


def test_streams_read_files_and_folders_and_add_to_a_table(spark, tmp_path):
    good = json.dumps({"city": "A", "value": 1.5})
    landed(spark, [good, good, good]).repartition(3).write.parquet(f"{tmp_path}/folder.parquet")
    landed(spark, [good, good]).toPandas().to_parquet(tmp_path / "single.parquet", coerce_timestamps="us")
    assert drained(spark, tmp_path / "folder.parquet", tmp_path, tmp_path / "c1").count() == 3
    assert drained(spark, tmp_path / "single.parquet", tmp_path, tmp_path / "c2").count() == 5
    assert drained(spark, tmp_path / "single.parquet", tmp_path, tmp_path / "c2").count() == 5


def test_a_topic_without_good_rows_leaves_an_empty_table(spark, tmp_path):
    landed(spark, [None, None]).write.parquet(f"{tmp_path}/topic")
    assert drained(spark, tmp_path / "topic", tmp_path, tmp_path / "c").count() == 0


def test_clock_fields_do_not_depend_on_the_session_zone(spark):
    hours = spark.createDataFrame([(7, f"2025-03-09T{h:02}:00:00Z", "pm25") for h in range(24)],
                                  "sensor long, text string, code string").withColumn("t", parse_instant("text"))
    fields = hours.select(utc_date("t").cast("string"), utc_hour("t"), measurement_id("sensor", "t", "code"))
    seen = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            seen[zone] = [tuple(r) for r in fields.collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen["UTC"] == seen["America/New_York"]
    assert [r[:2] for r in seen["UTC"]] == [("2025-03-09", h) for h in range(24)]
    assert len({r[2] for r in seen["UTC"]}) == 24


def test_full_replacement_leaves_no_old_date(spark, tmp_path):
    dates = spark.sql("select explode(array(date'2025-03-01', date'2025-03-02')) measured_date, 1 x")
    write_by_date(dates, f"{tmp_path}/t")
    write_by_date(dates.limit(1), f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1


def test_a_reading_without_an_id_leaves_its_old_date(spark, tmp_path):
    first = raw_frame(spark, [raw_row(parameter=None, city="A"), raw_row(measured_at=ts(3, 10), city="C")])
    later = raw_frame(spark, [raw_row(parameter=None, city="B", measured_at=ts(2, 10), ingested_at=ts(2, 11))])
    expected = staging.stg_measurements(first.union(later))

    write_by_date(staging.stg_measurements(first), f"{tmp_path}/staging")
    merge_into_staging(spark, f"{tmp_path}/staging", later)
    assert sorted(r.city for r in spark.read.parquet(f"{tmp_path}/staging").collect()) == ["B", "C"]

    models = IncrementalModels(spark, f"{tmp_path}/models", marts_wanted=("daily",))
    models.apply(first)
    models.apply(later)
    fct = star.fct_measurements(expected, star.dim_location(expected), star.dim_pollutant(expected))
    assert sorted(r.city for r in models.staging().collect()) == ["B", "C"]
    assert models.daily().collect() == marts.agg_city_daily(fct).collect()
