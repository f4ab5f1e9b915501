"""Poller: from landed station, sensor and measurement pages to flat
reading records ready to publish.

The distance join of stations to city centres is an equi-join on grid
cells followed by an exact great-circle test.  Cells are latitude bands one
search radius tall, each cut into longitude cells at least as wide as the
radius can reach at the band's most poleward edge (the whole band near the
poles).  A station takes its own cell; each centre is listed in the cells
around it, with wrap-around at the 180° meridian.  A station within the
radius of a centre therefore always shares a cell with one of that centre's
listings, and no pair is formed for stations far from every centre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.functions import great_circle_m
from aqspark.operators.sizing import bounded_broadcast


def _band_height_deg(radius_m: float) -> float:
    # Slightly more than the latitude span of the radius.
    return math.degrees(radius_m / catalog.EARTH_RADIUS_M) * 1.000001


def _band(lat: Column, height: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(height)).cast("bigint")


def _cells_in_band(band: Column, height: float, radius_m: float) -> Column:
    """Number of longitude cells of a band; each is wide enough that two
    points within the radius, one in the band, lie in adjacent cells."""
    ang = radius_m / catalog.EARTH_RADIUS_M
    lo = F.lit(-90.0) + band.cast("double") * F.lit(height)
    edge = F.greatest(F.abs(lo), F.abs(lo + F.lit(height))) + F.lit(math.degrees(ang))
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    s = F.lit(math.sin(ang / 2.0)) / cos_edge
    reach_deg = F.when(s >= 1.0, F.lit(360.0)).otherwise(F.degrees(F.asin(s)) * 2.0)
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) / reach_deg)).cast("bigint")


def _cell(lon: Column, n: Column) -> Column:
    width = F.lit(360.0) / n.cast("double")
    return F.pmod(F.floor((lon + F.lit(180.0)) / width).cast("bigint"), n)


def station_cells(stations: DataFrame, radius_m: float,
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Stations with the grid cell (band, cell) they fall in."""
    h = _band_height_deg(radius_m)
    band = _band(F.col(lat), h)
    return (stations.withColumn("g_band", band)
            .withColumn("g_cell", _cell(F.col(lon), _cells_in_band(F.col("g_band"), h, radius_m))))


def centre_cells(centres: DataFrame, radius_m: float) -> DataFrame:
    """Each centre listed in every cell a station within the radius can
    occupy: three bands, three cells each (fewer near the poles)."""
    h = _band_height_deg(radius_m)
    bands = centres.withColumn("g_band", F.explode(F.array(*[
        _band(F.col("lat"), h) + F.lit(d) for d in (-1, 0, 1)])))
    n = _cells_in_band(F.col("g_band"), h, radius_m)
    own = _cell(F.col("lon"), n)
    cells = bands.withColumn("g_cell", F.explode(F.array(*[F.pmod(own + F.lit(d), n) for d in (-1, 0, 1)])))
    return cells.select("city", "lat", "lon", "country", "g_band", "g_cell").distinct()


def latest_station_listing(listings: DataFrame) -> DataFrame:
    """Each station's attributes from its latest listing (latest cycle, then
    lowest fetch id)."""
    chosen = listings.groupBy("location_id").agg(F.min(F.struct(
        (-F.unix_micros("cycle_at")).alias("o_cycle"), F.col("fetch_id").alias("o_fetch"),
        F.col("name").isNull().alias("o_name_null"), "name", "latitude", "longitude")).alias("s"))
    return chosen.select("location_id", "s.name", "s.latitude", "s.longitude")


def stations_within(stations: DataFrame, centres: DataFrame,
                    radius_m: float = catalog.STATION_RADIUS_M,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Every (station, centre) pair within ``radius_m`` great-circle metres,
    inclusive.  Stations need ``location_id``, ``latitude``, ``longitude``
    (NULL positions are skipped); centres ``city``, ``lat``, ``lon``,
    ``country``.  Output: ``*keep``, location_id, city, country, distance_m.
    """
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    s = station_cells(located, radius_m)
    c = bounded_broadcast(centre_cells(centres, radius_m))
    joined = s.join(c, ["g_band", "g_cell"], "inner")
    dist = great_circle_m("latitude", "longitude", "lat", "lon")
    return (joined.withColumn("distance_m", dist)
            .where(F.col("distance_m") <= F.lit(float(radius_m)))
            .select(*keep, "location_id", "city", "country", "distance_m"))


def stations_near_cities(listings: DataFrame, centres: DataFrame,
                         radius_m: float = catalog.STATION_RADIUS_M) -> DataFrame:
    """Station-city pairs within the radius, stations at their latest listing."""
    return stations_within(latest_station_listing(listings), centres, radius_m)


def nearest_per_group(pairs: DataFrame, group: list[str], k: int) -> DataFrame:
    """At most ``k`` nearest stations per group, ties to the lower id, with
    their 1-based rank.  Spark keeps only the top k per task before the
    shuffle, so a crowded city does not move all of its pairs."""
    order = Window.partitionBy(*group).orderBy("distance_m", "location_id")
    return (pairs.withColumn("station_rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("station_rank") <= k))


def nearest_stations_per_city(pairs: DataFrame, k: int = catalog.STATIONS_PER_CITY) -> DataFrame:
    """The ``k`` nearest stations of each city centre."""
    return nearest_per_group(pairs, ["city"], k).select("city", "station_rank", "location_id", "distance_m")


def allowed_sensors(sensors: DataFrame,
                    names: tuple[str, ...] = catalog.ALLOWED_PARAMETERS) -> DataFrame:
    """Sensors whose parameter name is on the allow-list, matched exactly."""
    return sensors.where(F.col("parameter_name").isin(*names))


def lookback_readings(readings: DataFrame, hours: int = catalog.LOOKBACK_HOURS) -> DataFrame:
    """Results measured within ``hours`` before their cycle, both ends
    inclusive; a NULL time fails."""
    start = F.col("cycle_at") - F.make_dt_interval(hours=F.lit(hours))
    return readings.where(F.col("measured_at").between(start, F.col("cycle_at")))


def station_sensor_readings(stations: DataFrame, sensors: DataFrame,
                            readings: DataFrame) -> DataFrame:
    """Station -> sensor -> reading per cycle, two inner equi-joins."""
    st = stations.select("cycle_at", "location_id", "name", "latitude", "longitude")
    se = sensors.select("cycle_at", "location_id", "sensor_id", "parameter_name", "units")
    rd = readings.select("cycle_at", "sensor_id", "value", "measured_at")
    return (st.join(se, ["cycle_at", "location_id"]).join(rd, ["cycle_at", "sensor_id"])
            .select("cycle_at", "location_id", "name", "latitude", "longitude", "sensor_id",
                    "parameter_name", "units", "value", "measured_at"))


def cycle_stations(listings: DataFrame) -> DataFrame:
    """One listing per station and cycle: the one with the lowest fetch id."""
    chosen = listings.groupBy("cycle_at", "location_id").agg(F.min(F.struct(
        "fetch_id", F.col("name").isNull().alias("o_name_null"), "name", "latitude",
        "longitude")).alias("s"))
    return chosen.select("cycle_at", "location_id", "s.name", "s.latitude", "s.longitude")


def harvest_readings(listings: DataFrame, sensors: DataFrame, readings: DataFrame,
                     centres: DataFrame, radius_m: float = catalog.STATION_RADIUS_M,
                     per_city: int = catalog.STATIONS_PER_CITY,
                     lookback_hours: int = catalog.LOOKBACK_HOURS,
                     names: tuple[str, ...] = catalog.ALLOWED_PARAMETERS) -> DataFrame:
    """Flat 12-field reading records of each harvest cycle.

    Per cycle: stations within the radius of a centre, the nearest
    ``per_city`` per city, their allow-listed sensors, and those sensors'
    valued results inside the lookback window.  A station near two centres
    yields its readings under both.
    """
    stations = cycle_stations(listings)
    pairs = stations_within(stations, centres, radius_m,
                            keep=("cycle_at", "name", "latitude", "longitude"))
    nearest = nearest_per_group(pairs, ["cycle_at", "city"], per_city)
    se = allowed_sensors(sensors, names).select("cycle_at", "location_id", "sensor_id",
                                                "parameter_name", "units")
    rd = lookback_readings(readings.where(F.col("value").isNotNull()), lookback_hours) \
        .select("cycle_at", "sensor_id", "value", "measured_at")
    joined = nearest.join(se, ["cycle_at", "location_id"]).join(rd, ["cycle_at", "sensor_id"])
    return joined.select(
        F.col("cycle_at").alias("ingested_at"),
        "city",
        F.col("country").alias("country_code"),
        "location_id",
        F.col("name").alias("location_name"),
        "latitude", "longitude", "sensor_id",
        F.col("parameter_name").alias("parameter"),
        "value",
        F.col("units").alias("unit"),
        "measured_at",
    )
