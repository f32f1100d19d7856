"""Point-in-polygon rules on made-up outlines: holes, islands, notches, borders and vertices."""

from aerostar.operators.geo import shape_parts, site_country


def _ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def _shapes(spark):
    rows = [
        # A square with a square hole; the hole holds an enclave.
        ("Alpha", "Europe", 0, [_ring((0, 0), (10, 0), (10, 10), (0, 10)), _ring((4, 4), (6, 4), (6, 6), (4, 6))]),
        ("Enclave", "Europe", 0, [_ring((4, 4), (6, 4), (6, 6), (4, 6))]),
        # Shares the edge x = 10 with Alpha.
        ("Beta", "Asia", 0, [_ring((10, 0), (20, 0), (20, 10), (10, 10))]),
        # A concave "U" with a notch between x = 32 and x = 38 above y = 2.
        ("Gamma", "Africa", 0, [_ring((30, 0), (40, 0), (40, 10), (38, 10), (38, 2), (32, 2), (32, 10), (30, 10))]),
        # An island part of Beta.
        ("Beta", "Asia", 1, [_ring((50, 50), (52, 50), (52, 52), (50, 52))]),
    ]
    return spark.createDataFrame(rows, "Country string, Continent string, part_no int, "
                                       "rings array<array<struct<x:double,y:double>>>")


def test_site_country_rules(spark):
    pts = spark.createDataFrame([
        (2.0, 2.0), (5.0, 5.0), (5.0, 10.0), (5.0, 10.5), (6.0, 35.0), (1.0, 35.0), (51.0, 51.0),
        (0.0, 0.0), (80.0, 80.0), (4.0, 4.0),
    ], "Latitude double, Longitude double")
    got = {(r["Latitude"], r["Longitude"]): r["Country"] for r in site_country(pts, _shapes(spark)).collect()}
    assert got[(2.0, 2.0)] == "Alpha"
    assert got[(5.0, 5.0)] == "Enclave"            # inside the hole: the enclave, not Alpha
    assert got[(5.0, 10.0)] == "Alpha"             # on the shared border: smallest name
    assert got[(5.0, 10.5)] == "Beta"
    assert got[(6.0, 35.0)] is None                # in the concave notch
    assert got[(1.0, 35.0)] == "Gamma"
    assert got[(51.0, 51.0)] == "Beta"             # island part
    assert got[(0.0, 0.0)] == "Alpha"              # a vertex
    assert got[(80.0, 80.0)] is None               # at sea
    assert got[(4.0, 4.0)] == "Alpha"              # hole corner on both rings: smallest name


def test_points_on_sloped_borders_belong_to_a_country(spark):
    # Two made-up triangles that share the border from (0, 0) to (3, 1).
    shapes = spark.createDataFrame([("Upper", "Asia", 0, [_ring((0, 0), (3, 1), (0, 4))]),
                                    ("Lower", "Asia", 0, [_ring((0, 0), (3, 0), (3, 1))])],
                                   "Country string, Continent string, part_no int, rings array<array<struct<x:double,y:double>>>")
    on = [(k / 10, 3 * k / 10) for k in range(1, 10)] + [(0.1, 0.3), (0.123457, 0.370371)]
    on = {(round(y, 6), round(x, 6)): "Lower" for y, x in on}  # the smaller name
    beside = {(0.1000001, 0.3): "Upper", (0.0999999, 0.3): "Lower", (3.0, 1.0): "Upper", (3.1, 1.0): None}
    points = spark.createDataFrame([*on, *beside], "Latitude double, Longitude double")
    got = {(r["Latitude"], r["Longitude"]): r["Country"] for r in site_country(points, shapes).collect()}
    assert got == on | beside


def test_shape_parts_area_and_counts(spark):
    rows = {(r["Country"], r["part_no"]): r for r in shape_parts(_shapes(spark)).collect()}
    a = rows[("Alpha", 0)]
    assert (a["n_rings"], a["n_holes"], a["n_vertices"]) == (2, 1, 10)
    assert a["area"] == 96.0
    assert (a["min_x"], a["max_x"], a["min_y"], a["max_y"]) == (0.0, 10.0, 0.0, 10.0)
    assert rows[("Gamma", 0)]["area"] == 100.0 - 6 * 8
