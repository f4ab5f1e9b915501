"""Banded exact quantiles equal Spark's exact percentile, hot groups included."""

import random

import pytest
from pyspark.sql import functions as F

from aqspark.operators.quantiles import exact_quantiles


def test_banded_quantiles_equal_exact(spark):
    rng = random.Random(3)
    rows = [("hot", None, rng.random() * 100) for _ in range(30_000)]
    rows += [("hot", None, 5.0)] * 2_000                     # heavy ties inside the hot group
    rows += [(f"g{i}", "x", float(rng.randint(0, 9))) for i in range(50) for _ in range(rng.randint(1, 40))]
    rows += [("nulls", "x", None), ("nulls", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, h string, v double")
    got = {(r.g, r.h): (r.q50, r.q95, r.q99)
           for r in exact_quantiles(df, ["g", "h"], "v", [0.5, 0.95, 0.99], ["q50", "q95", "q99"],
                                    accuracy=1_000).collect()}
    want = {(r.g, r.h): tuple(r.q) for r in df.groupBy("g", "h").agg(
        F.percentile("v", [0.5, 0.95, 0.99]).alias("q")).collect()}
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-12)
