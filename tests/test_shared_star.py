import os
import subprocess
import sys

from aqspark.plans import star
from aqspark.sources.tables import read_raw


def test_jobs_share_one_stored_star_until_the_table_changes(spark, sf0001, tmp_path):
    table = str(tmp_path / "air_readings.parquet")
    raw = read_raw(spark, sf0001)
    raw.where("sensor_id % 2 = 0").write.parquet(table)
    before = set(star._shared.values())
    first = star.shared_star(spark, str(tmp_path)).stg
    matched = star.shared_star(spark, str(tmp_path), match_unit=True)
    assert len(set(star._shared.values()) - before) == 1
    assert matched.fct.count() == first.count()
    raw.where("sensor_id % 2 = 1").write.mode("append").parquet(table)
    assert star.shared_star(spark, str(tmp_path)).stg.count() > first.count()
    assert len(set(star._shared.values()) - before) == 2


def test_scratch_folders_go_with_the_application(tmp_path):
    script = f"""
from aqspark.session import build_session, run_folder, scratch_folder
spark = build_session(master="local[1]", conf={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
for folder in (run_folder(spark, "kept"), scratch_folder(spark, "scratch")):
    spark.range(3).write.mode("overwrite").parquet(folder + "/rows")
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120, capture_output=True,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert [f.split("-")[0] for f in os.listdir(tmp_path / "aqspark")] == ["kept"]
