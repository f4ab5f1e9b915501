"""Approximate answers stay within their stated error bounds."""

from collections import defaultdict

from aqspark import jobs
from aqspark.operators import quality
from aqspark.plans.star import shared_star
from aqspark.sources.tables import read_raw


def _rank_ok(values, q, p, tol=0.01):
    n = len(values)
    below = sum(v < q for v in values)
    at_or_below = sum(v <= q for v in values)
    return q in values and below <= (p + tol) * n and at_or_below >= (p - tol) * n


def test_percentiles_approx_rank_error(spark, sf001):
    star = shared_star(spark, sf001)
    approx = {tuple(r[:4]): (r.median_value, r.p95_value)
              for r in jobs.marts.daily_percentiles_approx(star.fct).collect()}
    groups = defaultdict(list)
    for r in jobs.marts.dated_pollutants(star.fct).select(
            "measured_date", "city", "country_code", "parameter", "value").collect():
        groups[tuple(r[:4])].append(r.value)
    assert set(approx) == set(groups)
    for key, (med, p95) in approx.items():
        assert _rank_ok(groups[key], med, 0.5) and _rank_ok(groups[key], p95, 0.95)


def test_distinct_estimate_error(spark, sf001):
    raw = read_raw(spark, sf001)
    est = {(r.city, r.measured_date): (r.deliveries, r.readings_estimate)
           for r in quality.distinct_readings_approx(raw).collect()}
    v = quality.keyed_valid_readings(raw)
    exact = {(r.city, r.d): (r.n, r.k) for r in v.selectExpr(
        "city", "to_date(measured_at) AS d", "sensor_id", "measured_at", "parameter").groupBy("city", "d")
        .agg({"*": "count"}).withColumnRenamed("count(1)", "n")
        .join(v.selectExpr("city", "to_date(measured_at) AS d", "sensor_id", "measured_at", "parameter")
              .distinct().groupBy("city", "d").count().withColumnRenamed("count", "k"), ["city", "d"]).collect()}
    assert set(est) == set(exact)
    off5 = 0
    for key, (n, e) in est.items():
        n_exact, k = exact[key]
        assert n == n_exact and abs(e - k) <= 0.10 * k
        off5 += abs(e - k) > 0.05 * k
    assert off5 <= 0.02 * len(est)


def test_lag_quantiles_rank_error(spark, sf001):
    summary = quality.reading_summary(read_raw(spark, sf001))
    lags = defaultdict(list)
    for r in quality.reading_lags(summary).collect():
        lags[r.city].append(r.lag_hours)
    for r in quality.ingest_lag_quantiles_approx(summary).collect():
        vals = lags[r.city]
        assert r.readings == len(vals)
        for q, p in ((r.p50_lag_hours, 0.5), (r.p90_lag_hours, 0.9), (r.p99_lag_hours, 0.99)):
            assert _rank_ok(vals, q, p)
