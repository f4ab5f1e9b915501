"""Star schema: station and pollutant dimensions and the enriched fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.functions import (
    category,
    coordinates_label,
    display_name,
    exceedance_ratio,
    exceeds_threshold,
    is_pollutant,
    who_threshold,
)
from aqspark.schemas import FACT_COLUMNS

_STATION_ATTRS = ("location_name", "city", "country_code", "latitude", "longitude")


def station_choice_order() -> F.Column:
    """Struct whose minimum is a station's chosen attribute set: each of
    name, city, country and position ascending with NULLs last."""
    parts = []
    for c in _STATION_ATTRS:
        parts += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def dim_location(stg: DataFrame) -> DataFrame:
    """One row per known station with a ``"lat, lon"`` map label.

    A station seen with several attribute sets (renamed or moved) keeps the
    set that sorts first.  Distinct sets are taken first: that is a hashed
    aggregate, while the minimum of sets, which hold text, sorts its input.
    """
    chosen = (stg.where(F.col("location_id").isNotNull())
              .select("location_id", *_STATION_ATTRS).distinct()
              .groupBy("location_id")
              .agg(F.min(station_choice_order()).alias("s")))
    return chosen.select(
        "location_id",
        *[F.col(f"s.{c}").alias(c) for c in _STATION_ATTRS],
        coordinates_label("s.latitude", "s.longitude").alias("coordinates"),
    )


def dim_pollutant(stg: DataFrame) -> DataFrame:
    """Observed (parameter, unit) pairs with their catalogue attributes."""
    pairs = stg.select("parameter", "unit").distinct()
    return pairs.select(
        "parameter", "unit",
        display_name("parameter").alias("display_name"),
        category("parameter").alias("category"),
        who_threshold("parameter").alias("who_threshold"),
        is_pollutant("parameter").alias("is_pollutant"),
    )


def fct_measurements(stg: DataFrame, locations: DataFrame, pollutants: DataFrame,
                     match_unit: bool = False) -> DataFrame:
    """Readings enriched with station and pollutant attributes.

    Place columns come from the station dimension (NULL without a station).
    Pollutant attributes join on parameter alone, so a parameter observed in
    k units repeats its readings k times; ``match_unit=True`` joins on
    parameter and unit (NULL matching NULL) so each reading appears once.
    Callers decide whether the dimensions are broadcast
    (``sizing.bounded_broadcast``).
    """
    m = stg.alias("m")
    loc = locations.select(
        F.col("location_id").alias("l_location_id"),
        F.col("city").alias("l_city"),
        F.col("country_code").alias("l_country_code"),
        F.col("location_name").alias("l_location_name"),
        F.col("latitude").alias("l_latitude"),
        F.col("longitude").alias("l_longitude"),
    )
    pol = pollutants.select(
        F.col("parameter").alias("p_parameter"),
        F.col("unit").alias("p_unit"),
        F.col("display_name").alias("parameter_display_name"),
        F.col("category").alias("parameter_category"),
        "who_threshold", "is_pollutant",
    )
    if not match_unit:
        pol = pol.drop("p_unit")
    joined = m.join(loc, F.col("m.location_id") == F.col("l_location_id"), "left")
    cond = F.col("m.parameter") == F.col("p_parameter")
    if match_unit:
        cond = F.col("m.parameter").eqNullSafe(F.col("p_parameter")) & \
            F.col("m.unit").eqNullSafe(F.col("p_unit"))
    joined = joined.join(pol, cond, "left")
    out = joined.select(
        "m.measurement_id", "m.sensor_id", "m.location_id", "m.parameter",
        "m.measured_at", "m.measured_date", "m.measured_hour", "m.ingested_at",
        F.col("l_city").alias("city"),
        F.col("l_country_code").alias("country_code"),
        F.col("l_location_name").alias("location_name"),
        F.col("l_latitude").alias("latitude"),
        F.col("l_longitude").alias("longitude"),
        "parameter_display_name", "parameter_category", "who_threshold",
        "is_pollutant", "m.value", "m.unit",
        exceeds_threshold("m.value", "who_threshold").alias("exceeds_who_threshold"),
        exceedance_ratio("m.value", "who_threshold").alias("who_exceedance_ratio"),
    )
    return out.select(*FACT_COLUMNS)
