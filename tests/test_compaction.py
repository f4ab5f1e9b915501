from aqspark import jobs
from aqspark.schemas import RAW_COLUMNS
from aqspark.sources.tables import read_raw


def test_the_named_raw_table_holds_each_delivery_once(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001).limit(500).checkpoint()
    raw.union(raw.limit(100)).write.parquet(str(tmp_path / "air_readings.parquet"))
    for _ in range(2):
        stored = jobs.distinct_raw_deliveries_stored(spark, str(tmp_path))
        assert stored.columns == list(RAW_COLUMNS)
        assert stored.count() == stored.distinct().count() == raw.distinct().count()
    assert read_raw(spark, str(tmp_path)).count() == 600
