"""Streams equal their batch models across micro-batches and restarts."""

import pytest
from pyspark.sql import functions as F

from aqspark.operators import marts, staging
from aqspark.plans.star import build_star
from aqspark.schemas import RAW_SCHEMA
from aqspark.sources.tables import read_raw
from aqspark.streaming.models import IncrementalModels, start_model_refresh
from aqspark.streaming.sources import landed_stream
from tests.compare import diff_rows


def _same(a, b):
    problems = diff_rows(a.columns, [tuple(r) for r in a.collect()], b.columns,
                         [tuple(r) for r in b.collect()])
    assert not problems, "\n".join(problems)


def _land_by_day(df, column, folder, days):
    """Land the rows of each day as its own file, oldest first."""
    day = F.to_date(column)
    for lo, hi in days:
        part = df.where((day >= F.lit(lo).cast("date")) & (day < F.lit(hi).cast("date")))
        part.coalesce(1).write.parquet(f"{folder}/from-{lo}")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_incremental_models_equal_batch_across_restart(spark, data_root, sample, tmp_path):
    raw = read_raw(spark, f"{data_root}/{sample}")
    landing = str(tmp_path / "landing")
    bounds = ["2025-02-01", "2025-03-08", "2025-03-15", "2025-03-22", "2025-04-30"]
    _land_by_day(raw, F.col("ingested_at"), landing, list(zip(bounds[:2], bounds[1:3])))
    models = IncrementalModels(spark, str(tmp_path / "models"), as_of="2025-04-10",
                               marts_wanted=("daily", "moving_average", "city_ranking"))
    ckpt = str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", "1") \
            .option("recursiveFileLookup", "true").parquet(landing)
        start_model_refresh(stream, models, ckpt).awaitTermination()

    run()
    _land_by_day(raw, F.col("ingested_at"), landing, list(zip(bounds[2:4], bounds[3:5])))
    run()
    star = build_star(spark, raw, str(tmp_path / "batch"))
    daily = marts.agg_city_daily(star.fct)
    stg = staging.stg_measurements(raw)
    _same(models.read("staging"), stg)
    _same(models.read("daily"), daily)
    _same(models.read("moving_average"), marts.moving_average(daily))
    _same(models.read("city_ranking"), marts.city_ranking(daily, "2025-04-10"))


def test_retried_batch_after_partial_failure(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001)
    first = raw.where(F.col("ingested_at") < F.lit("2025-03-15").cast("timestamp"))
    models = IncrementalModels(spark, str(tmp_path / "models"), as_of="2025-04-10",
                               marts_wanted=("daily", "moving_average"))
    models.apply(first, 0)

    class Interrupted(Exception):
        pass

    def fail(*_args, **_kwargs):
        raise Interrupted()

    # The second batch stops after the daily mart is written, as if the
    # executor running the rest were lost; the retry must finish the job.
    original = models.refresh_moving_average
    models.refresh_moving_average = fail
    with pytest.raises(Interrupted):
        models.apply(raw, 1)
    models.refresh_moving_average = original
    models.apply(raw, 1)
    daily = marts.agg_city_daily(build_star(spark, raw, str(tmp_path / "batch")).fct)
    _same(models.read("daily"), daily)
    _same(models.read("moving_average"), marts.moving_average(daily))


def test_full_rebuild_option_gives_the_same_mart(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001)
    models = IncrementalModels(spark, str(tmp_path / "models"), as_of="2025-04-10",
                               marts_wanted=("daily", "moving_average", "city_ranking"),
                               rebuild_on_dimension_change=True)
    cut = F.lit("2025-03-15").cast("timestamp")
    models.apply(raw.where(F.col("ingested_at") < cut), 0)
    models.apply(raw.where(F.col("ingested_at") >= cut), 1)
    daily = marts.agg_city_daily(build_star(spark, raw, str(tmp_path / "batch")).fct)
    _same(models.read("daily"), daily)
    _same(models.read("moving_average"), marts.moving_average(daily))
    _same(models.read("city_ranking"), marts.city_ranking(daily, "2025-04-10"))
