"""Point-in-polygon assignment of sites to countries.

Country outlines are planar polygons in degrees, one row per polygon part:
the first ring is the outer boundary and the others are holes.  Candidate
(position, part) pairs share a cell of a whole-degree grid and the part's
bounding box, so one plan serves outline tables of every size.  The exact test runs as SQL higher-order functions over the ring
arrays: an on-segment test for boundary points and even-odd ray casting for
the interior.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_DEGREES = 5

# Coordinates as they are written, to ten decimals: products of differences are then exact, and a
# point lies on a sloped border or beside it without rounding.
_EXACT = "decimal(13, 10)"

# Per ring of a candidate part: is the point on one of its edges, and is it inside the ring by the
# even-odd rule.  ``px``/``py`` are the point's longitude and latitude.  ``side`` is the point's
# side of the line through an edge: 0 on the line, positive left of an edge that goes up.
_RING_TESTS = """
transform(transform(exact_rings, r -> transform(sequence(0, size(r) - 2), i -> named_struct(
    'a', r[i], 'b', r[i + 1],
    'side', (r[i + 1].x - r[i].x) * (y - r[i].y) - (r[i + 1].y - r[i].y) * (x - r[i].x)))),
  edges -> named_struct(
    'on_ring', exists(edges, e -> e.side = 0
        AND x BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x)
        AND y BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y)),
    'odd', aggregate(edges, false, (odd, e) ->
        odd != ((e.a.y > y) != (e.b.y > y) AND (e.side > 0) = (e.b.y > e.a.y)))))
"""


def polygon_parts(shapes: DataFrame) -> DataFrame:
    """Outline parts with the bounding box of their outer ring."""
    outer = F.col("rings")[0]
    return shapes.select(
        "Country", "Continent", "part_no", "rings",
        F.array_min(F.transform(outer, lambda p: p["x"])).alias("min_x"),
        F.array_max(F.transform(outer, lambda p: p["x"])).alias("max_x"),
        F.array_min(F.transform(outer, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(outer, lambda p: p["y"])).alias("max_y"),
    )


def site_country(positions: DataFrame, shapes: DataFrame, lat: str = "Latitude",
                 lon: str = "Longitude") -> DataFrame:
    """Country and Continent of each distinct (lat, lon) position.

    A point strictly inside a part (inside its outer ring, outside every hole,
    on no ring) takes that country.  Otherwise a point lying on the ring of
    one or more countries takes the smallest country name.  Otherwise NULL.
    """
    cell = lambda degrees: F.floor(F.col(degrees) / GRID_DEGREES)
    pts = positions.select(F.col(lat).alias("py"), F.col(lon).alias("px")).distinct()
    exact = f"array<array<struct<x: {_EXACT}, y: {_EXACT}>>>"
    parts = (polygon_parts(shapes).withColumn("exact_rings", F.col("rings").cast(exact)).drop("rings")
             .withColumn("cell_x", F.explode(F.sequence(cell("min_x"), cell("max_x"))))
             .withColumn("cell_y", F.explode(F.sequence(cell("min_y"), cell("max_y")))))
    cand = pts.withColumns({"cell_x": cell("px"), "cell_y": cell("py")}).join(parts, ["cell_x", "cell_y"]).where(
        F.col("px").between(F.col("min_x"), F.col("max_x")) & F.col("py").between(F.col("min_y"), F.col("max_y"))
    ).withColumns({"x": F.col("px").cast(_EXACT), "y": F.col("py").cast(_EXACT)}).select(
        "px", "py", "Country", "Continent", F.expr(_RING_TESTS).alias("t"))
    on_any = F.exists("t", lambda r: r["on_ring"])
    in_hole = F.exists(F.slice("t", F.lit(2), F.size("t")), lambda r: r["odd"])
    strict = F.col("t")[0]["odd"] & ~on_any & ~in_hole
    cc = F.struct("Country", "Continent")
    per_point = cand.groupBy("px", "py").agg(
        F.min(F.when(strict, cc)).alias("inside"),
        F.min(F.when(on_any, cc)).alias("border"),
    )
    best = F.coalesce(F.col("inside"), F.col("border"))
    return (
        pts.join(per_point, ["px", "py"], "left")
        .select(
            F.col("py").alias(lat), F.col("px").alias(lon),
            best["Country"].alias("Country"), best["Continent"].alias("Continent"),
        )
    )


def shape_parts(shapes: DataFrame) -> DataFrame:
    """Per polygon part: ring and vertex counts, outer bounding box and area.

    Area is the absolute shoelace area of the outer ring minus the absolute
    areas of the holes, in square degrees.
    """
    ring_area = (
        "abs(aggregate(sequence(0, size(r) - 2), cast(0 as double), (acc, i) -> "
        "acc + r[i].x * r[i + 1].y - r[i + 1].x * r[i].y)) / 2"
    )
    areas = F.expr(f"transform(rings, r -> {ring_area})")
    parts = polygon_parts(shapes)
    return parts.select(
        "Country", "part_no", "Continent",
        F.size("rings").alias("n_rings"),
        (F.size("rings") - 1).alias("n_holes"),
        F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).alias("n_vertices"),
        "min_x", "max_x", "min_y", "max_y",
        (areas[0] - F.aggregate(F.slice(areas, F.lit(2), F.size(areas)), F.lit(0.0), lambda acc, a: acc + a)).alias("area"),
    )
