"""The nearest neighbours of every point on a sphere, exact and without comparing all pairs.

Points are placed in cubic cells of space.  Two points no farther apart than the
edge of a cell lie in the same or in touching cells, wherever they are: there
are no seams at a pole or a date line.  The search starts with cells so small
that even the densest holds few points.  A point whose k-th neighbour is nearer
than the cell's edge is done; the others search again in larger cells.

Points at one place are merged first.  Only the first few of their ids can be
anyone's neighbours, so a place with very many points costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

EARTH_M = 6_371_000.0
GROWTH = 2  # a cell's edge doubles this many times from round to round
LEVELS = 25  # with an edge of 2**24 m, all cells that hold points touch
CELL_POINTS = 64


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance in whole metres between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x, y: F.pow(F.sin((x - y) / 2), 2)
    chord = half(a, b) + F.cos(a) * F.cos(b) * half(F.radians(lon_a), F.radians(lon_b))
    return F.round(2 * EARTH_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("int")


def with_cells(places: DataFrame) -> DataFrame:
    """Add x, y, z: the cells of one metre that the points lie in."""
    lat, lon = F.radians("lat"), F.radians("lon")
    cell = lambda value: F.floor(F.lit(EARTH_M) * value).cast("long")
    return places.withColumns({"x": cell(F.cos(lat) * F.cos(lon)), "y": cell(F.cos(lat) * F.sin(lon)), "z": cell(F.sin(lat))})


def first_level(places: DataFrame, group: str) -> int:
    """The largest cells, as a power of two of a metre, of which none holds over ``CELL_POINTS`` places."""
    at = places.select(group, F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"), "x", "y", "z")
    cells = at.groupBy(group, "level", *[F.expr(f"shiftright({c}, level)").alias(c) for c in "xyz"]).count()
    full = cells.groupBy("level").agg(F.max("count").alias("points")).where(F.col("points") > CELL_POINTS)
    crowded = full.agg(F.min("level")).first()[0]
    return LEVELS - 1 if crowded is None else max(crowded - 1, 0)


def nearest_neighbours(points: DataFrame, k: int, group: str) -> DataFrame:
    """(id, neighbour, metres): the ``k`` nearest other points of the same ``group``, ties to the lower id.

    ``points`` has id, lat, lon (degrees) and the group, none of them NULL, and
    no id twice.  Groups of ``k`` points or fewer give all others.
    """
    same_place = Window.partitionBy(group, "lat", "lon").orderBy("id")
    lead = points.select("id", group, "lat", "lon").withColumn("nth", F.row_number().over(same_place)).where(F.col("nth") <= k + 1)
    places = cut_lineage(with_cells(lead.groupBy(group, "lat", "lon").agg(F.array_sort(F.collect_list("id")).alias("ids"))))
    sizes = points.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    # What is searched for are places, each for its first k + 1 neighbours: one of them may be the asking point.
    waiting, level, found = places.join(sizes, group), first_level(places, group), None
    closest = Window.partitionBy(group, "lat", "lon").orderBy("metres", "neighbour")
    while True:
        cell = lambda c: F.shiftright(c, level)
        near = F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda d: d.cast("long"))
        asked = waiting.select(group, "lat", "lon", "size", *[cell(c).alias(c) for c in "xyz"])
        for c in "xyz":
            asked = asked.withColumn("step", F.explode(near)).withColumn(c, F.col(c) + F.col("step")).drop("step")
        held = places.select(group, *[cell(c).alias(c) for c in "xyz"], F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "ids")
        pairs = (asked.join(held, [group, "x", "y", "z"])
                 .select(group, "lat", "lon", "size", F.explode("ids").alias("neighbour"),
                         great_circle_m("lat", "lon", "lat_b", "lon_b").alias("metres")))
        best = cut_lineage(pairs.withColumn("nth", F.row_number().over(closest)).where(F.col("nth") <= k + 1))
        if level == LEVELS - 1:
            done = best
        else:
            # Unseen points are farther than the edge, so at least that far once rounded.
            all_seen = F.col("nth") == F.col("size")
            near_enough = (F.col("nth") == k + 1) & (F.col("metres") < 2**level)
            settled = best.where(all_seen | near_enough).select(group, "lat", "lon").distinct()
            done = best.join(settled, [group, "lat", "lon"], "left_semi")
            waiting = cut_lineage(waiting.join(settled, [group, "lat", "lon"], "left_anti"))
        found = done if found is None else found.unionByName(done)
        if level == LEVELS - 1 or waiting.isEmpty():
            break
        level = min(level + GROWTH, LEVELS - 1)
    near = found.groupBy(group, "lat", "lon").agg(F.array_sort(F.collect_list(F.struct("metres", "neighbour"))).alias("near"))
    own = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k)
    return (points.select("id", group, "lat", "lon").join(near, [group, "lat", "lon"])
            .select("id", F.explode(own).alias("n")).select("id", "n.neighbour", "n.metres"))
