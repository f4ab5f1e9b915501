"""Star schema and mart rules on hand-built rows."""

import datetime as dt

import pytest

from aqspark.operators import marts, staging, star
from tests.rows import raw_frame, raw_row, ts


def _fact(spark, rows, match_unit=False):
    stg = staging.stg_measurements(raw_frame(spark, rows))
    return star.fct_measurements(stg, star.dim_location(stg), star.dim_pollutant(stg), match_unit)


def _daily(spark, rows, match_unit=False):
    return marts.agg_city_daily(_fact(spark, rows, match_unit))


def _readings(values, parameter="pm25", unit="µg/m³", day=1, units=None):
    return [raw_row(sensor_id=i + 1, parameter=parameter, value=v, unit=(units[i] if units else unit),
                    measured_at=ts(day, 10)) for i, v in enumerate(values)]


def test_fact_thresholds_and_dimensions(spark):
    rows = [raw_row(sensor_id=1, value=15.0), raw_row(sensor_id=2, value=15.01),
            raw_row(sensor_id=3, parameter="pm10", value=90.0),
            raw_row(sensor_id=4, parameter="co", value=900.0, unit="ppm"),
            raw_row(sensor_id=5, parameter="radon", value=1.0),
            raw_row(sensor_id=6, location_name="Alpha", value=1.0),
            raw_row(sensor_id=8, location_id=None, city="A", value=1.0)]
    fct = {r.sensor_id: r for r in _fact(spark, rows).collect()}
    assert (fct[1].exceeds_who_threshold, fct[1].who_exceedance_ratio) == (False, 1.0)
    assert (fct[2].exceeds_who_threshold, fct[2].who_exceedance_ratio) == (True, 1.0)
    assert (fct[3].exceeds_who_threshold, fct[3].who_exceedance_ratio) == (True, 2.0)
    assert (fct[4].exceeds_who_threshold, fct[4].who_exceedance_ratio) == (False, None)
    assert (fct[5].parameter_display_name, fct[5].parameter_category, fct[5].is_pollutant) == ("radon", "Other", True)
    assert fct[1].location_name == "Alpha" and fct[1].city == "A"
    assert fct[8].city is None
    dim = star.dim_location(staging.stg_measurements(raw_frame(spark, rows))).collect()
    assert [(d.location_id, d.location_name, d.coordinates) for d in dim] == [(7, "Alpha", "10.5, -20.25")]


@pytest.mark.parametrize("values,parameter,units,expected", [
    ([10, 20, 60], "pm25", None, (30.0, 10.0, 60.0, 26.46, 2.0, 2, 3, 2)),
    ([15.004], "pm25", None, (15.0, 15.0, 15.0, None, 1.0, 1, 1, 2)),
    ([20, 40], "no2", None, (30.0, 20.0, 40.0, 14.14, 1.2, 1, 2, None)),
    ([20, 40], "no2", ["µg/m³", "ppm"], (30.0, 20.0, 40.0, 11.55, 1.2, 2, 4, None)),
])
def test_daily_statistics(spark, values, parameter, units, expected):
    rows = _readings([float(v) for v in values], parameter=parameter, units=units)
    out = _daily(spark, rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.avg_value, r.min_value, r.max_value, r.stddev_value, r.avg_who_ratio,
            r.hours_exceeding_who, r.measurement_count, r.risk_score) == expected


def test_unit_matched_fact_counts_each_reading_once(spark):
    rows = _readings([20.0, 40.0], parameter="no2", units=["µg/m³", "ppm"])
    r = _daily(spark, rows, match_unit=True).collect()[0]
    assert (r.measurement_count, r.stddev_value) == (2, 14.14)


@pytest.mark.parametrize("mean,score", [(15, 1), (35, 2), (55, 3), (150, 4), (250, 5), (15.01, 2),
                                        (35.01, 3), (55.01, 4), (150.01, 5), (250.01, 6)])
def test_risk_bands(spark, mean, score):
    r = _daily(spark, _readings([float(mean)])).collect()[0]
    assert r.risk_score == score


def test_meteorological_parameters_give_no_daily_row(spark):
    rows = _readings([10.0], parameter="temperature") + _readings([50.0], parameter="humidity")
    assert _daily(spark, rows).count() == 0


def _series(spark, by_day, city="A"):
    rows = []
    for i, (day, value) in enumerate(by_day):
        rows.append(raw_row(sensor_id=100 + i, value=float(value), city=city,
                            location_id=abs(hash(city)) % 1000, measured_at=ts(day, 10)))
    return _daily(spark, rows)


def test_moving_average_rows_and_calendar(spark):
    days = [(1, 10), (2, 20), (3, 20), (4, 5), (5, 40), (6, 60), (7, 160), (10, 260)]
    daily = _series(spark, days)
    got = sorted((r.measured_date.day, r.moving_avg_7d, r.moving_avg_3d, r.day_over_day_change, r.trend)
                 for r in marts.moving_average(daily).collect())
    assert got == [(1, 10.0, 10.0, None, "Stable"), (2, 15.0, 15.0, 10.0, "Worsening"),
                   (3, 16.67, 16.67, 0.0, "Stable"), (4, 13.75, 15.0, -15.0, "Improving"),
                   (5, 19.0, 21.67, 35.0, "Worsening"), (6, 25.83, 35.0, 20.0, "Worsening"),
                   (7, 45.0, 86.67, 100.0, "Worsening"), (10, 80.71, 160.0, 100.0, "Worsening")]
    cal = {r.measured_date.day: (r.moving_avg_7d, r.moving_avg_3d)
           for r in marts.moving_average(daily, calendar=True).collect()}
    assert cal[10] == (105.0, 260.0)


def test_city_ranking_window_labels_and_rank(spark):
    rows = []
    specs = [("A", [(dt.date(2024, 1, 1), 300), (dt.date(2024, 1, 2), 20), (dt.date(2024, 1, 3), 10)]),
             ("B", [(dt.date(2024, 1, 15), 110)]),
             ("C", [(dt.date(2023, 12, 31), 500), (dt.date(2024, 2, 2), 10)])]
    n = 0
    for city, days in specs:
        for d, v in days:
            n += 1
            rows.append(raw_row(sensor_id=n, city=city, location_id=ord(city), value=float(v),
                                measured_at=ts(d.day, 10, month=d.month, year=d.year)))
    daily = _daily(spark, rows)
    got = {r.city: (r.avg_pm25_30d, r.avg_risk_score, r.max_risk_score, r.current_risk_label,
                    r.days_with_data, r.pollution_rank)
           for r in marts.city_ranking(daily, "2024-01-31").collect()}
    assert got == {"A": (110.0, 3.0, 6, "Moderate", 3, 1), "B": (110.0, 4.0, 4, "Unhealthy", 1, 1),
                   "C": (10.0, 1.0, 1, "Good", 1, 3)}
    latest = {r.city: r.current_risk_label for r in marts.city_ranking(daily, "2024-01-31", label="latest").collect()}
    worst = {r.city: r.current_risk_label for r in marts.city_ranking(daily, "2024-01-31", label="worst").collect()}
    assert latest["A"] == "Good" and worst["A"] == "Hazardous"
    top = marts.top_polluted_cities(marts.city_ranking(daily, "2024-01-31"), k=2).collect()
    assert [(r.position, r.city) for r in top] == [(1, "A"), (2, "B")]


def test_temperature_pairs_and_correlation(spark):
    rows, n = [], 0
    for hour, temps, pms in [(10, [10, 12], [20, 40]), (11, [20], [40]), (12, [30], [80]),
                             (13, [25], []), (14, [-2], [90])]:
        for t in temps:
            n += 1
            rows.append(raw_row(sensor_id=n, parameter="temperature", value=float(t), measured_at=ts(1, hour)))
        for p in pms:
            n += 1
            rows.append(raw_row(sensor_id=n, parameter="pm25", value=float(p), measured_at=ts(1, hour)))
    pairs = marts.temperature_pm25_pairs(_fact(spark, rows))
    got = sorted((r.measured_hour, r.temperature, r.pm25_value) for r in pairs.collect())
    assert got == [(10, 11.0, 30.0), (11, 20.0, 40.0), (12, 30.0, 80.0)]
    corr = marts.series_correlation(pairs).collect()[0]
    assert corr.pair_count == 3 and round(corr.correlation, 4) == 0.9544


def test_correlation_null_for_constant_or_single(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0), ("A", 1.0, 3.0), ("B", 5.0, 6.0)],
                               "city string, temperature double, pm25_value double")
    got = {r.city: r.correlation for r in marts.series_correlation(df).collect()}
    assert got == {"A": None, "B": None}


def test_exact_percentiles(spark):
    r = marts.daily_percentiles(_fact(spark, _readings([10.0, 20.0, 60.0]))).collect()[0]
    assert (r.median_value, r.p95_value) == pytest.approx((20.0, 56.0), rel=1e-12)
