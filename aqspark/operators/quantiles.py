"""Exact quantiles per group without gathering a group in one task.

An exact quantile needs the values at two ranks of each group.  Sorting a
whole group, or keeping a map of its distinct values, puts the group in one
task, and a hot group can hold a third of all rows.  Instead:

1. One aggregate per group gives the row count ``n`` and a bounded-memory
   quantile sketch evaluated just below and just above each target
   (``p -/+ 3 / accuracy``).  The sketch's rank error is at most
   ``n / accuracy``, so for ``n >= accuracy`` the band between the two
   values contains both target ranks.
2. A second aggregate counts, exactly, the values below each band and inside
   it, which confirms the containment.  A band that does not contain its
   ranks (only possible for groups smaller than ``accuracy``) is widened to
   the whole group, which is then small.
3. Only the values inside a band, about ``6 n / accuracy`` rows, are ordered (a
   window per group and target).  Equal ones are counted first, so a value that
   very many rows share is a single row; running counts then tell which values
   stand at the two ranks, and these are interpolated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.operators.sizing import bounded_broadcast, materialize


def _same_group(keys, left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str], accuracy: int = 10_000) -> DataFrame:
    """One row per group of ``keys`` with column ``names[i]`` the exact
    ``probs[i]`` quantile of ``value`` (position ``(n - 1) p``, linear
    interpolation between neighbours).  NULL values are ignored."""
    # Three steps read the rows; what they are derived from is computed once.
    rows = materialize(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v")))
    margin = 3.0 / accuracy
    bounds = []
    for p in probs:
        bounds += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = materialize(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", bounds, accuracy).alias("b")))
    targets = sketch.select(
        *keys, "n",
        F.posexplode(F.array(*[
            F.struct(F.lit(p).alias("p"), F.col("b")[2 * i].alias("lo"), F.col("b")[2 * i + 1].alias("hi"))
            for i, p in enumerate(probs)])).alias("i", "t"))
    targets = targets.select(*keys, "n", "i", "t.p", "t.lo", "t.hi",
                             F.floor((F.col("n") - 1) * F.col("t.p")).cast("bigint").alias("k1"))
    targets = targets.withColumn("k2", F.least(F.col("k1") + 1, F.col("n") - 1))

    joined = rows.alias("r").join(bounded_broadcast(targets).alias("t"), _same_group(keys, "r", "t"))
    checked = joined.groupBy(*[F.col(f"t.{k}") for k in keys], "t.i").agg(
        F.count_if(F.col("r.v") < F.col("t.lo")).alias("below"),
        F.count_if((F.col("r.v") >= F.col("t.lo")) & (F.col("r.v") <= F.col("t.hi"))).alias("inside"))
    bands = targets.alias("t").join(
        checked.alias("c"), _same_group(keys, "t", "c") & (F.col("t.i") == F.col("c.i"))).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], "t.i", "t.p", "t.n", "t.k1", "t.k2",
        ((F.col("c.below") <= F.col("t.k1")) & (F.col("c.below") + F.col("c.inside") > F.col("t.k2")))
        .alias("ok"), "t.lo", "t.hi", "c.below")
    bands = materialize(bands.select(
        *keys, "i", "p", "n", "k1", "k2",
        F.when(F.col("ok"), F.col("lo")).alias("lo"),
        F.when(F.col("ok"), F.col("hi")).alias("hi"),
        F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0)).alias("below")))

    in_band = rows.alias("r").join(bounded_broadcast(bands).alias("b"), _same_group(keys, "r", "b")).where(
        (F.col("b.lo").isNull() | (F.col("r.v") >= F.col("b.lo")))
        & (F.col("b.hi").isNull() | (F.col("r.v") <= F.col("b.hi")))).select(
        *[F.col(f"b.{k}").alias(k) for k in keys], "b.i", "b.p", "b.n", "b.k1", "b.k2", "b.below",
        F.col("r.v").alias("v"))
    counted = in_band.groupBy(*in_band.columns).agg(F.count("*").alias("copies"))
    up_to = Window.partitionBy(*keys, "i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("end", F.sum("copies").over(up_to) + F.col("below"))
    first = F.col("end") - F.col("copies")
    picked = (ranked.where(F.col("k1").between(first, F.col("end") - 1) | F.col("k2").between(first, F.col("end") - 1))
              .groupBy(*keys, "i", "p", "n", "k1").agg(F.min("v").alias("x1"), F.max("v").alias("x2")))
    h = (F.col("n") - 1) * F.col("p")
    result = picked.select(*keys, "i", (F.col("x1") + (h - F.col("k1")) * (F.col("x2") - F.col("x1"))).alias("q"))
    wide = result.groupBy(*keys).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(name)
                                      for i, name in enumerate(names)])
    return wide
