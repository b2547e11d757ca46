"""Towns, their growth, catchments and light clusters against plain versions on small inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import ZONE_SCHEMA, make_root, square, zone_row
from zonalake.functions.grid import LAKE_GRID
from zonalake.operators.nearest import nearest_targets
from zonalake.plans import catchments, landcover, light_clusters, towns

CLASSES = "px int, py int, from_class int, to_class int"


def _patches(cells):
    left, found = set(cells), []
    while left:
        todo, patch = [left.pop()], set()
        while todo:
            x, y = todo.pop()
            patch.add((x, y))
            for near in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if near in left:
                    left.remove(near)
                    todo.append(near)
        found.append(patch)
    return found


def test_town_growth_equals_a_flood_fill(spark):
    random = np.random.default_rng(4)
    # Pixels around the corner of four tiles, dense enough for winding towns that cross them.
    rows = [(x, y, *[None if p < 0.05 else 50 if p < 0.6 else 10 for p in random.random(2)]) for x in range(25, 60) for y in range(28, 52)]
    got = {(r.px, r.py): tuple(r)[2:] for r in towns.town_growth(spark.createDataFrame(rows, CLASSES)).collect()}
    old = _patches({(x, y) for x, y, a, _ in rows if a == 50})
    before = {(x, y): a for x, y, a, _ in rows}
    area = lambda cells: sum((0.05 * 111.32) ** 2 * math.cos(math.radians(8 + (y + 0.5) * 0.05)) for _, y in cells)
    want = {}
    for town in _patches({(x, y) for x, y, _, b in rows if b == 50}):
        new = [c for c in town if before[c] not in (None, 50)]
        want[min(town, key=lambda c: (c[1], c[0]))] = (len(town), pytest.approx(area(town)), pytest.approx(area(new)), sum(bool(o & town) for o in old))
    assert got == want and max(w[3] for w in want.values()) > 1
    assert towns.town_growth(spark.createDataFrame([], CLASSES)).count() == 0


def test_growth_scores_ignore_their_own_tile(spark):
    random = np.random.default_rng(6)
    rows = [(x, y, 50 if random.random() < 0.2 else 10, 50 if random.random() < 0.3 else 20) for x in range(30, 50) for y in range(10)]
    score = lambda some: {(r.px, r.py): r.score for r in towns.growth_scores(spark.createDataFrame(some, CLASSES)).collect()}
    first = score(rows)
    changed = score([(x, y, a, b if x < 40 else 70 - b) for x, y, a, b in rows])
    assert set(first) == {(x, y) for x, y, a, _ in rows if a != 50}
    assert all(first[c] == changed[c] for c in first if c[0] >= 40)
    assert any(first[c] != changed[c] for c in first if c[0] < 40)
    alone = score([r for r in rows if r[0] < 40])
    assert alone and all(0 <= v <= 1 for v in alone.values())


def _ranked_right(score, grew):
    """Area under the ROC curve; ties count half."""
    values, place = np.unique(score, return_inverse=True)
    ends = np.cumsum(np.bincount(place))
    ranks = (ends - (np.bincount(place) - 1) / 2)[place]
    n = grew.sum()
    return (ranks[grew].sum() - n * (n + 1) / 2) / (n * (len(grew) - n))


def test_growth_is_learned(spark, data_root):
    classes = landcover.pixel_classes(spark.read.parquet(f"{data_root}/landcover_maps.parquet"))
    found = towns.urban_growth_model(spark, data_root).join(towns.built_up_around(classes), ["px", "py"], "left").fillna(0).toPandas()
    grew = found["grew"].to_numpy()
    assert _ranked_right(found["score"], grew) > _ranked_right(found["near"], grew)


def test_nearest_targets_anywhere(spark):
    random = np.random.default_rng(8)
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(random.uniform(-180, 180, 300), random.uniform(-90, 90, 300)))]
    points += [(300, 179.99, 10.0), (301, 0.0, 90.0), (302, 77.5, 13.0), (303, -180.0, 0.0)]
    # A dense town, a few lone sites, one beyond the date line, and two at one spot.
    sites = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(random.normal(77.6, 0.05, 200), random.normal(13, 0.05, 200)))]
    sites += [(900, -179.9, 10.0), (901, 30.0, -60.0), (899, 30.0, -60.0), (902, -60.0, 85.0)]

    def km(a, b):
        (x0, y0), (x1, y1) = (np.radians(p[1:]) for p in (a, b))
        return 2 * 6371.0088 * math.asin(min(1, math.sqrt(math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2)))
    rows = lambda some, name: spark.createDataFrame(some, f"{name} bigint, x double, y double")
    got = {r.point: (r.target, r.km) for r in nearest_targets(rows(points, "point"), rows(sites, "target")).collect()}
    want = {p[0]: min((round(km(p, s), 9), s[0]) for s in sites) for p in points}
    assert {p: t for p, (t, _) in got.items()} == {p: t for p, (_, t) in want.items()}
    assert all(got[p][1] == pytest.approx(want[p][0], abs=1e-6) for p in want)
    assert nearest_targets(rows(points, "point"), rows([], "target")).count() == 0


def test_nearest_targets_within_a_limit(spark):
    random = np.random.default_rng(9)
    # A dense town, its surroundings, both sides of the date line and a pole; two points have the same id, two have none.
    town = lambda n: list(zip(random.normal(77.6, 0.01, n), random.normal(13, 0.01, n)))
    wide = lambda n: list(zip(random.uniform(77.4, 77.8, n), random.uniform(12.8, 13.2, n)))
    far = [(179.99, 10.0), (-179.99, 10.0), (50.0, 89.99), (-130.0, 89.99), (30.0, -60.0)]
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(town(200) + wide(200) + far)]
    points += [(7, 77.45, 13.15), (None, 77.6, 13.0), (None, 77.45, 12.85)]
    sites = [(i, float(x), float(y)) for i, (x, y) in enumerate(town(3000) + wide(100) + far[:1] + far[2:3])]
    # Another target at the spot of the first, and one that is found only by its second place.
    sites += [(-1, *sites[0][1:]), (5000, 0.0, 0.0), (5000, 30.0, -60.03)]

    def km(a, b):
        (x0, y0), (x1, y1) = (np.radians(p[1:]) for p in (a, b))
        return 2 * 6371.0088 * math.asin(min(1, math.sqrt(math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2)))
    want = {}
    for p in points:
        best = min((round(km(p, s), 9), s[0]) for s in sites)
        if best[0] <= 5:
            want[p[0]] = min(best, want.get(p[0], best))
    rows = lambda some, name: spark.createDataFrame(some, f"{name} bigint, x double, y double")
    near = nearest_targets(rows(points, "point"), rows(sites, "target"), 5.0, depth=18)
    got = near.collect()
    assert len(got) == len(want) and {r.point: r.target for r in got} == {p: t for p, (_, t) in want.items()}
    assert all(r.km == pytest.approx(want[r.point][0], abs=1e-6) for r in got)
    assert nearest_targets(rows(points, "point"), rows([], "target"), 5.0).count() == 0
    assert nearest_targets(rows([], "point"), rows(sites, "target"), 5.0).count() == 0


def test_limited_search_joins_once_where_targets_are_few(spark):
    rows = lambda name: spark.range(100).selectExpr(f"id {name}", "id / 10 x", "id / 20 y")
    plan = nearest_targets(rows("point"), rows("target"), 5.0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_catchments(spark):
    people = spark.createDataFrame([(0, 0, 10.0), (1, 0, 30.0), (100, 0, 0.0)], "px int, py int, people double")
    x = lambda px: 68 + (px + 0.5) * 0.05
    sites = spark.createDataFrame([(5, x(0), 8.025), (4, x(0), 8.025), (6, x(100), 8.025), (7, 20.0, 70.0)], "line_id bigint, x double, y double")
    got = {r.line_id: tuple(r)[1:] for r in catchments.catchments(people, sites).collect()}
    step = math.radians(0.05) * math.cos(math.radians(8.025)) * 6371.0088
    assert got[4] == (2, 40.0, pytest.approx(0.75 * step, rel=1e-6), pytest.approx(step, rel=1e-6))
    assert got[5] == got[7] == (0, 0.0, None, None) and got[6] == (1, 0.0, None, pytest.approx(0, abs=1e-6))
    assert catchments.catchments(people, sites.where("false")).count() == 0


def test_light_clusters(spark):
    values = [(1, 2020, 3.0), (2, 2020, 2.0), (3, 2020, 1.0), (4, 2020, 2.0), (1, 2021, 5.0), (2, 2021, 5.0), (1, 2022, 1.0), (3, 2022, 2.0)]
    borders = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "zone_uid_a bigint, zone_uid_b bigint")
    got = {(r.zone_uid, r.year): tuple(r)[2:] for r in light_clusters.local_clusters(spark.createDataFrame(values, "zone_uid bigint, year int, value double"), borders).collect()}
    z = 1 / math.sqrt(0.5)
    assert got == {(1, 2020): (2, pytest.approx(z), pytest.approx(-z / 2), pytest.approx(-1.0), "outlier"), (2, 2020): (2, 0.0, 0.0, 0.0, None),
                   (3, 2020): (2, pytest.approx(-z), pytest.approx(z / 2), pytest.approx(-1.0), "outlier"),
                   (1, 2022): (1, -1.0, 1.0, -1.0, "outlier"), (3, 2022): (1, 1.0, -1.0, -1.0, "outlier")}


def test_change_hotspots(spark):
    x = lambda px: LAKE_GRID.x0 + px * LAKE_GRID.dx
    zones = spark.createDataFrame([zone_row(i, str(i), 2011, [square(x(10 * i), 8, 0.5)]) for i in range(3)], ZONE_SCHEMA)
    # Zone 0 changes in 10 of 100 pixels, zone 1 in 20; zone 2 has too few pixels to count.
    pixels = spark.range(210).selectExpr("cast(id div 10 as int) px", "cast(id % 10 as int) py").selectExpr("*", "py < px div 10 + 1 and px < 20 changed")
    both = pixels.withColumn("year", F.explode(F.array(F.lit("2015"), F.lit("2021")))).selectExpr(
        "px * 10 + py obs_id", "'landcover' product", "px", "py", "'T' tile_id", "to_timestamp(year || '-01-01') ts",
        "if(changed and year = '2021', 50.2D, 10.9D) value", "current_timestamp() ingested_at")
    got = landcover.landcover_change_hotspots(spark, make_root(spark, {"zones": zones, "landcover_maps": both})).collect()
    assert [tuple(r) for r in got] == [(1, 1, 100, 0.2), (2, 0, 100, 0.1)]
