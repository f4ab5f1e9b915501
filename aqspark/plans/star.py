"""Build the star schema once and share it between marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aqspark.operators import staging, star
from aqspark.operators.sizing import bounded_broadcast
from aqspark.session import scratch_folder
from aqspark.sources.tables import file_state, read_raw, table_path


@dataclass
class Star:
    """Staging, both dimensions and the fact of one build."""

    stg: DataFrame
    locations: DataFrame
    pollutants: DataFrame
    fct: DataFrame


def store_star(raw: DataFrame, folder: str, min_value: float | None = 0.0) -> None:
    """Stage ``raw`` and store staging and both dimensions in ``folder``.

    Staging is read by both dimensions and by the fact; storing it once is
    cheaper than recomputing the deduplication three times, and the stored
    columnar table lets each reader prune columns.
    """
    staging.stg_measurements(raw, min_value).write.mode("overwrite").parquet(f"{folder}/stg_measurements")
    stg = raw.sparkSession.read.parquet(f"{folder}/stg_measurements")
    star.dim_location(stg).write.mode("overwrite").parquet(f"{folder}/dim_location")
    star.dim_pollutant(stg).write.mode("overwrite").parquet(f"{folder}/dim_pollutant")


def read_star(spark: SparkSession, folder: str, match_unit: bool = False) -> Star:
    """The star stored in ``folder``, with its fact.

    The dimensions are counted and broadcast only when under the size bound, so
    the fact join never shuffles the readings for them.
    """
    stg = staging.staging_order(spark.read.parquet(f"{folder}/stg_measurements"))
    locations, pollutants = (spark.read.parquet(f"{folder}/{name}") for name in ("dim_location", "dim_pollutant"))
    fct = star.fct_measurements(stg, bounded_broadcast(locations), bounded_broadcast(pollutants), match_unit=match_unit)
    return Star(stg, locations, pollutants, fct)


def build_star(spark: SparkSession, raw: DataFrame, folder: str,
               match_unit: bool = False, min_value: float | None = 0.0) -> Star:
    """Store the star of ``raw`` in ``folder`` and read it back."""
    store_star(raw, folder, min_value)
    return read_star(spark, folder, match_unit)


#: Folders of the stars that this process stored, by application, input and rule.
_shared: dict[tuple, str] = {}


def shared_star(spark: SparkSession, data_dir: str, match_unit: bool = False,
                min_value: float | None = 0.0) -> Star:
    """The star of the raw table in ``data_dir``, stored once for all jobs of the
    application.  A change to the table's files makes the next job store anew."""
    key = (spark.sparkContext.applicationId, data_dir, min_value, file_state(spark, table_path(data_dir, "air_readings")))
    if key not in _shared:
        folder = scratch_folder(spark, "star")
        store_star(read_raw(spark, data_dir), folder, min_value)
        _shared[key] = folder
    return read_star(spark, _shared[key], match_unit)
