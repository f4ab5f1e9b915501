"""Quality reports on hand-built series."""

from aqspark.operators import quality, staging
from tests.rows import raw_frame, raw_row, ts


def test_coverage_gaps_and_episodes(spark):
    rows = [raw_row(sensor_id=1, value=v, measured_at=ts(1, h)) for h, v in
            [(10, 20.0), (11, 30.0), (14, 40.0), (15, 10.0), (16, 50.0)]]
    rows.append(raw_row(sensor_id=1, value=99.0, measured_at=ts(1, 11), ingested_at=ts(1, 9)))
    stg = staging.stg_measurements(raw_frame(spark, rows))
    gaps = [(g.gap_start.hour, g.gap_end.hour, g.missing_hours)
            for g in quality.station_coverage_gaps(stg).collect()]
    assert gaps == [(12, 13, 2)]
    episodes = sorted((e.episode_start.hour, e.episode_end.hour, e.hours, e.peak_level)
                      for e in quality.exceedance_episodes(stg).collect())
    assert episodes == [(10, 11, 2, 30.0), (14, 14, 1, 40.0), (16, 16, 1, 50.0)]


def test_summary_counts_resent_rows_and_takes_the_latest(spark):
    # Delivered three times alike, then corrected, then back at the first value under another name.
    rows = [raw_row(value=v, location_name=n, city=c, ingested_at=ts(1, h)) for v, n, c, h in
            [(5.0, "North", "A", 11), (5.0, "North", "A", 12), (5.0, "North", "A", 13), (7.0, "North", "A", 14),
             (5.0, "New North", "B", 15)]]
    r, = quality.reading_summary(raw_frame(spark, rows)).collect()
    assert (r.deliveries, r.distinct_values, r.first_value, r.final_value, r.city) == (5, 2, 5.0, 5.0, "B")
    assert (r.first_ingested_at.hour, r.last_ingested_at.hour) == (11, 15)


def test_exact_repeats_are_counted_and_removed(spark):
    rows = [raw_row(value=v, sensor_id=s) for v, s in [(1.0, 1)] * 3 + [(float("nan"), None)] * 2 + [(2.0, 1)]]
    raw = raw_frame(spark, rows).repartition(4)
    r, = quality.raw_quality_report(raw).collect()
    assert (r.rows, r.repeated_rows, r.nan_value, r.null_sensor_id, r.valid_rows) == (6, 3, 2, 2, 4)
    assert quality.distinct_raw_deliveries(raw).count() == 3
