"""Regional smog events: polluted hours joined in space and time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqspark import catalog
from aqspark.functions import great_circle_m, round_half_up
from aqspark.operators.components import connected_components
from aqspark.operators.harvest import stations_within
from aqspark.operators.sizing import materialize

#: PM2.5 above this is polluted; the risk band Unhealthy begins here.
POLLUTED_ABOVE = 55.0
HOUR = 3_600_000_000


def polluted_runs(stg: DataFrame, above: float = POLLUTED_ABOVE) -> DataFrame:
    """Runs of a station's polluted hours that follow each other within an hour:
    location_id, begins, ends, hours and peak."""
    levels = (stg.where((F.col("parameter") == catalog.PM25) & F.col("location_id").isNotNull())
              .groupBy("location_id", "measured_at").agg(F.avg("value").alias("level"))
              .where(round_half_up("level", 8) > above))
    series = Window.partitionBy("location_id").orderBy("measured_at")
    since = F.unix_micros("measured_at") - F.unix_micros(F.lag("measured_at").over(series))
    numbered = (levels.withColumn("breaks", F.coalesce((since > HOUR).cast("int"), F.lit(0)))
                .withColumn("run", F.sum("breaks").over(series.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("location_id", "run")
            .agg(F.min("measured_at").alias("begins"), F.max("measured_at").alias("ends"),
                 F.count("*").alias("hours"), F.max("level").alias("peak")).drop("run"))


def station_places(locations: DataFrame, radius_m: float = catalog.STATION_RADIUS_M) -> DataFrame:
    """location_id, latitude, longitude and ``place`` of the stations with a position.

    Stations of one place are less than a quarter of the radius apart: they share
    a cell that is a sixth of it high, and as wide at most.  A place is named by its
    smallest location_id.
    """
    height = math.degrees(radius_m / 6 / catalog.EARTH_RADIUS_M)
    band = F.floor(F.col("latitude") / height)
    widest = F.cos(F.radians(F.greatest(band, -band - 1) * height))
    cell = Window.partitionBy(band, F.floor(F.col("longitude") * F.abs(widest) / height))
    placed = [F.abs(c) < F.lit(math.inf) for c in ("latitude", "longitude")]
    return (locations.where(placed[0] & placed[1])
            .select("location_id", "latitude", "longitude", F.min("location_id").over(cell).alias("place")))


def place_distances(places: DataFrame, radius_m: float = catalog.STATION_RADIUS_M) -> DataFrame:
    """(place, other, distance_m), the smaller place first, wherever stations of both
    may be within the radius of each other.  The distance is that of the stations
    which name the places, so two others are less than half a radius closer or
    farther apart."""
    named = places.where("location_id = place").select("location_id", "latitude", "longitude")
    centres = named.select(F.col("location_id").alias("city"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"), F.lit(None).cast("string").alias("country"))
    return (stations_within(named, centres, 1.5 * radius_m).where("location_id < city")
            .select(F.col("location_id").alias("place"), F.col("city").alias("other"), "distance_m"))


def with_spells(runs: DataFrame) -> DataFrame:
    """Add ``spell``, the first of the runs that links connect within a place."""
    earlier = Window.partitionBy("place").orderBy("begins", "run")
    last = F.max("reach").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(last.isNull() | (F.col("begins") > last), F.col("run"))
    return (runs.withColumn("first", first)
            .withColumn("spell", F.last("first", ignorenulls=True)
                        .over(earlier.rowsBetween(Window.unboundedPreceding, 0))).drop("first"))


def meeting_spells(spells: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs (a, b) of spells, with their groups, that come within an hour of each
    other at two places of ``near``.  They meet by day, so years of history are not
    paired with each other."""
    by_day = spells.withColumn("day", F.explode(F.sequence(F.to_date("begins"), F.to_date("reach"))))
    other = by_day.select(F.col("place").alias("other"), "day", F.col("spell").alias("b"), F.col("group").alias("group_b"),
                          F.col("begins").alias("other_begins"), F.col("reach").alias("other_reach"))
    return (by_day.join(near, "place").join(other, ["other", "day"])
            .where("begins <= other_reach and other_begins <= reach")
            .select(F.col("spell").alias("a"), "b", F.col("group").alias("group_a"), "group_b"))


def regrouped(spells: DataFrame, links: DataFrame) -> DataFrame:
    """Spells with the groups joined that ``links`` (a, b) connect."""
    return materialize(spells.join(connected_components(links), F.col("group") == F.col("node"), "left")
                       .withColumn("group", F.coalesce("component", "group")).drop("node", "component"))


def pollution_events(stg: DataFrame, locations: DataFrame, radius_m: float = catalog.STATION_RADIUS_M,
                     above: float = POLLUTED_ABOVE) -> DataFrame:
    """One row per event: the polluted hours that links connect, directly or
    through others, where a link joins hours of the same or of neighbouring
    stations at most an hour apart.

    Hours of one station are joined to runs first.  Within a run no gap exceeds
    an hour, so two runs are linked exactly if neither begins more than an hour
    after the other ends.  Runs of stations so close that all are neighbours are
    then joined to spells, and spells of places so close that all their stations
    are neighbours to groups.  Single stations are compared only between groups
    that are still apart, so the work does not grow with the square of the
    stations of a city.
    """
    places = materialize(station_places(locations, radius_m))
    runs = materialize(polluted_runs(stg, above).withColumn("run", F.monotonically_increasing_id())
                       .withColumn("reach", F.col("ends") + F.make_dt_interval(hours=F.lit(1))))
    runs = materialize(with_spells(runs.join(places, "location_id", "left")
                                   .withColumn("place", F.coalesce("place", "location_id"))))
    spells = materialize(runs.groupBy("place", "spell").agg(F.min("begins").alias("begins"), F.max("reach").alias("reach"))
                         .withColumn("group", F.col("spell")))
    near = materialize(place_distances(places.join(runs.select("place").distinct(), "place", "left_semi"), radius_m))

    surely = F.col("distance_m") <= radius_m / 2
    spells = regrouped(spells, meeting_spells(spells, near.where(surely)).select("a", "b"))
    apart = meeting_spells(spells, near.where(~surely)).where("group_a != group_b").distinct()
    one, two = (runs.select(F.col("spell").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in
                                                       ("begins", "reach", "latitude", "longitude")]) for k in "ab")
    links = (apart.join(one, "a").join(two, "b").where("begins_a <= reach_b and begins_b <= reach_a")
             .where(great_circle_m("latitude_a", "longitude_a", "latitude_b", "longitude_b") <= F.lit(float(radius_m)))
             .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    events = runs.join(regrouped(spells, links).select("spell", F.col("group").alias("event")), "spell")
    # Stations first: an event may hold very many runs of few stations.
    stations = events.groupBy("event", "location_id").agg(
        F.min("begins").alias("begins"), F.max("ends").alias("ends"), F.sum("hours").alias("hours"),
        F.max("peak").alias("peak"))
    return (stations.groupBy("event")
            .agg(F.min(F.struct("begins", "location_id")).alias("first"), F.max("ends").alias("event_end"),
                 F.count("*").alias("stations"), F.sum("hours").alias("station_hours"), F.max("peak").alias("peak_level"))
            .select(F.col("first.begins").alias("event_start"), F.col("first.location_id").alias("first_location_id"),
                    "event_end", "stations", "station_hours", "peak_level"))
