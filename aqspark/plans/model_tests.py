"""Data tests on the stored models: keys, missing values and references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The key columns, which must be filled and unique.
KEYS = (("stg_measurements", "measurement_id"), ("dim_location", "location_id"),
        ("dim_pollutant", "parameter"), ("fct_measurements", "measurement_id"))
#: Further columns that must be filled.
FILLED = tuple((m, "city") for m in ("agg_city_daily", "moving_average", "city_ranking", "temperature_pm25_pairs"))
#: Columns whose values must occur in a dimension.
REFERENCES = (("fct_measurements", "location_id", "dim_location"), ("fct_measurements", "parameter", "dim_pollutant"))


def missing_values(table: DataFrame, column: str) -> DataFrame:
    """Rows without a value in ``column``."""
    return table.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """Distinct values that occur more than once."""
    return (table.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("failures")))


def unknown_references(table: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Rows whose value is missing from the dimension's column of that name."""
    return (table.where(F.col(column).isNotNull()).select(column)
            .join(dimension.select(column).distinct(), column, "left_anti")
            .agg(F.count("*").alias("failures")))


def run_model_tests(spark: SparkSession, database: str) -> DataFrame:
    """One row per test of the models stored in ``database``, passed or not."""
    def table(model):
        return spark.table(f"{database}.{model}")

    results = [(m, c, "not_null", missing_values(table(m), c)) for m, c in KEYS + FILLED]
    results += [(m, c, "unique", repeated_values(table(m), c)) for m, c in KEYS]
    results += [(m, c, "relationships", unknown_references(table(m), c, table(d))) for m, c, d in REFERENCES]
    return reduce(DataFrame.union, [
        counted.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                       "failures", (F.col("failures") == 0).alias("passed"))
        for model, column, test, counted in results])
