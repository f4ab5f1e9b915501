"""Physical plans have the intended shape."""

from aqspark.operators import harvest, marts, quality, staging, star
from aqspark.operators.sizing import bounded_broadcast, dealt_out, materialize
from aqspark.sources.tables import read_raw, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _star(spark, data_dir):
    stg = staging.stg_measurements(read_raw(spark, data_dir))
    loc, pol = materialize(star.dim_location(stg)), materialize(star.dim_pollutant(stg))
    return stg, star.fct_measurements(stg, bounded_broadcast(loc), bounded_broadcast(pol))


def test_dimensions_are_broadcast_into_the_fact(spark, sf0001):
    _, fct = _star(spark, sf0001)
    plan = _plan(fct)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_deduplication_limits_before_the_shuffle(spark, sf0001):
    text = _plan(staging.stg_measurements(read_raw(spark, sf0001)))
    below_shuffle = text[text.find("Exchange"):]
    assert "Exchange" in text and "Partial" in below_shuffle and "WindowGroupLimit" in below_shuffle


def _below_last_shuffle(df) -> str:
    """What the tasks do that read the input."""
    text = _plan(df)
    return text[text.rfind("Exchange"):]


def test_tasks_that_read_deliveries_do_not_sort_them(spark, sf0001):
    raw = read_raw(spark, sf0001)
    for df in (staging.stg_measurements(raw), quality.reading_summary(raw)):
        reading = _below_last_shuffle(df)
        assert "HashAggregate" in reading and "Sort" not in reading


def test_repeats_are_looked_for_after_the_only_shuffle_of_the_rows(spark, sf0001):
    raw = read_raw(spark, sf0001)
    for df, shuffles in ((quality.distinct_raw_deliveries(raw), 1), (quality.raw_quality_report(raw), 2)):
        assert "Aggregate" not in _below_last_shuffle(df) and _plan(df).count("Exchange") == shuffles


def test_more_rows_are_dealt_out_to_more_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS k")
    dealt = dealt_out(rows, "k", task_rows=50)
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.selectExpr("k", "spark_partition_id() AS p").distinct().count() == 100


def test_moving_average_windows_share_one_shuffle(spark, sf0001):
    daily = spark.read.parquet(_daily_path(spark, sf0001))
    text = _plan(marts.moving_average(daily))
    assert text.count("Exchange") == 1 and text.count("Window [") == 1


def _daily_path(spark, sf0001, _cache={}):
    if "p" not in _cache:
        import tempfile
        path = tempfile.mkdtemp(prefix="aqspark-daily-") + "/daily"
        _, fct = _star(spark, sf0001)
        marts.agg_city_daily(fct).write.parquet(path)
        _cache["p"] = path
    return _cache["p"]


def test_distance_join_is_an_equi_join(spark, sf0001):
    stations = spark.createDataFrame([(1, 0.1, 0.1)], "location_id bigint, latitude double, longitude double")
    text = _plan(harvest.stations_within(stations, read_table(spark, sf0001, "city_centres")))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
