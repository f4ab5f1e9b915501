"""Reading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a landed Parquet table; columns and filters are pruned and
    pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str = "air_readings") -> DataFrame:
    """The raw sink with its 12 columns in order."""
    return read_table(spark, data_dir, name).select(*RAW_COLUMNS)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Number, size and a digest of the files of a table, which change when files
    are added, replaced or removed.  Files are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(files.agg(F.count("*"), F.sum("length"),
                           F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())
