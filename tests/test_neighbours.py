"""Tests for nearest-neighbour joins, validated against brute-force search."""

import math

import numpy as np
import pytest

from blotter.columns import DISTANCE, STATION_DISTRICT
from blotter.kernels.kdtree import NeighbourQuery
from blotter.operators import geo, neighbours
from blotter.operators.enrichment import enrich
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture(params=["broadcast", "by region", "by region, crowded"])
def strategy(request, monkeypatch):
    """Lower the size thresholds so a few thousand points exercise the large-scale code paths."""
    if request.param != "broadcast":
        request.getfixturevalue("nothing_is_small")
    if request.param == "by region, crowded":
        monkeypatch.setattr(neighbours, "_POINTS_PER_TASK", 100)
        monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 20)


def _make_points(seed, num_points, num_dims):
    """Generate points on a coarse grid to force ties, with a third identical and a few outliers."""
    rng = np.random.default_rng(seed)
    points = np.round(
        rng.normal(size=(num_points, num_dims)) * (20 if num_dims == 2 else 2)
    )
    points[rng.random(num_points) < 1 / 3] = 1.0
    points[:3] *= 1e6
    return points


def _run_knn_search(frame, queries, points, knn_params):
    coord_cols = [f"c{axis}" for axis in range(points.shape[1])]
    schema = "id bigint, " + ", ".join(f"{name} double" for name in coord_cols)
    invalid_rows = [
        (-1, *[None] * len(coord_cols)),
        (-2, *[math.nan] * len(coord_cols)),
    ]
    queries_df, points_df = (
        frame(
            [*((i, *row) for i, row in enumerate(coords.tolist())), *invalid_rows],
            schema,
        )
        for coords in (queries, points)
    )
    result_df = neighbours.with_neighbours(
        queries_df, points_df, coord_cols, ["id"], knn_params
    )
    rows = result_df.select("id", "neighbours.id", "neighbours.squared").collect()
    assert len(rows) == len(queries) + len(invalid_rows)
    return {
        query_id: list(zip(sq_dists, ids, strict=True))
        for query_id, ids, sq_dists in rows
    }


def _brute_force_knn(queries, points, knn_params):
    expected = {-1: [], -2: []}
    for query_id, query in enumerate(queries):
        ranked = sorted(
            zip(np.square(points - query).sum(axis=1), range(len(points)), strict=True)
        )
        nearest = ranked[: knn_params.count]
        nearest_with_ties = [pair for pair in ranked if pair[0] <= nearest[-1][0]]
        expected[query_id] = nearest_with_ties if knn_params.keep_ties else nearest
    return expected


@pytest.mark.parametrize(
    "width, wanted",
    [
        (2, NeighbourQuery(1)),
        (2, NeighbourQuery(1, keep_ties=True)),
        (7, NeighbourQuery(10)),
    ],
)
def test_knn_is_exact_and_breaks_ties_by_smallest_id(frame, strategy, width, wanted):
    queries = _make_points(1, 300, width)
    points = _make_points(2, 3000, width)
    assert _run_knn_search(frame, queries, points, wanted) == _brute_force_knn(
        queries, points, wanted
    )


@pytest.mark.parametrize("size", [0, 3])
def test_knn_returns_all_points_when_fewer_than_k(frame, strategy, size):
    queries = _make_points(1, 5, 2)
    points = _make_points(2, size, 2)
    assert _run_knn_search(
        frame, queries, points, NeighbourQuery(5)
    ) == _brute_force_knn(queries, points, NeighbourQuery(5))


def test_approximate_knn_has_high_recall(frame, strategy):
    queries, points = np.split(np.random.default_rng(3).normal(size=(4200, 6)), [200])
    approx = _run_knn_search(frame, queries, points, NeighbourQuery(5, reach=0.5))
    exact = _brute_force_knn(queries, points, NeighbourQuery(5))
    hits = [
        sq_dist <= exact[i][-1][0] + 1e-12
        for i in range(200)
        for sq_dist, _ in approx[i]
    ]
    assert len(hits) == 1000 and 0.9 < np.mean(hits) < 1


@pytest.mark.parametrize("inline_sites", [48, 0], ids=["listed", "indexed"])
def test_nearest_site_keeps_or_breaks_ties(frame, monkeypatch, inline_sites):
    monkeypatch.setattr(geo, "_INLINE_SITES", inline_sites)
    coord_schema = "x_coordinate double, y_coordinate double"
    df = frame(
        [(1, 0.0, 0.0), (2, None, 0.0), (3, 9.0, 10.0)], f"id int, {coord_schema}"
    )
    sites_df = frame(
        [
            (8, "east", 3.0, 4.0),
            (7, None, -3.0, 4.0),
            (9, "far", 9.0, 9.0),
            (6, "lost", 0.0, None),
        ],
        f"key int, name string, {coord_schema}",
    )

    def join_nearest(sites_df, keep_ties):
        column_mapping = {"key": "site", "name": "site_name"}
        joined_df = geo.join_nearest_site(
            df, sites_df, column_mapping, "distance", keep_ties=keep_ties
        )
        return joined_df.select("id", "distance", "site", "site_name")

    expected_without_ties = [
        (1, 5.0, 7, None),
        (2, None, None, None),
        (3, 1.0, 9, "far"),
    ]
    assert_rows_equal(join_nearest(sites_df, False), expected_without_ties)
    assert_rows_equal(
        join_nearest(sites_df, True), [*expected_without_ties, (1, 5.0, 8, "east")]
    )
    assert_rows_equal(
        join_nearest(sites_df.filter("key = 6"), True),
        [(n, None, None, None) for n in (1, 2, 3)],
    )


@pytest.mark.parametrize("copies", [3, 5000], ids=["listed", "indexed"])
def test_colocated_sites_all_tie_at_any_distance(frame, copies):
    coord_schema = "x_coordinate double, y_coordinate double"
    sites_df = frame(
        [(key, 0.0, 1.0) for key in range(copies)], f"key int, {coord_schema}"
    )
    df = frame([(0.0, 0.0), (1e200, 0.0)], coord_schema)
    joined_df = geo.join_nearest_site(df, sites_df, {"key": "site"}, "far").select(
        "far", "site"
    )
    assert_rows_equal(
        joined_df,
        [(distance, key) for distance in (1.0, 1e200) for key in range(copies)],
    )


def test_small_site_table_avoids_shuffle_join_and_python_udf(spark, frame):
    df = spark.range(10).selectExpr("double(id) AS x_coordinate", "0D AS y_coordinate")
    sites_df = frame(
        [(1, 0.0, 0.0)], "key int, x_coordinate double, y_coordinate double"
    )
    plan = get_executed_plan(
        geo.join_nearest_site(df, sites_df, {"key": "site"}, "distance")
    )
    assert not [node for node in ("Exchange", "Join", "Python") if node in plan]


def test_utm_projection_matches_meridian_arc_and_is_symmetric(frame):
    points = [(45, -87), (0, -87), (40, -90), (40, -84), (-1, -87), (40, 88)]
    projected_df = geo.project_utm(frame(points, "latitude double, longitude double"))
    meridian, equator, west, east, *out_of_bounds = projected_df.select(
        *geo.UTM_COLUMNS
    ).collect()
    assert meridian == pytest.approx((500000, 4982950.400), abs=1e-3)
    assert equator == (500000, 0)
    assert (1e6 - west.easting, west.northing) == pytest.approx(east, abs=1e-6)
    assert out_of_bounds == [(None, None)] * 2


def test_enrichment_falls_back_to_utm_metres_without_planar_columns(frame):
    lat_lon_schema = "latitude double, longitude double"
    incidents_df = frame(
        [(None, 45.0, -87.0), (None, None, -87.0)],
        f"incident_date timestamp_ntz, {lat_lon_schema}",
    )
    stations_df = frame(
        [(1, "equator", 0.0, -87.0)],
        f"district int, district_name string, {lat_lon_schema}",
    )
    [row] = enrich(incidents_df, stations_df).collect()
    assert (row[DISTANCE], row[STATION_DISTRICT]) == (
        pytest.approx(4982950.400, abs=1e-3),
        1,
    )


@pytest.mark.parametrize("keep_ties", [True, False])
def test_inlined_site_distances_avoid_per_row_arrays(spark, frame, keep_ties):
    sites_df = frame(
        [(key, 2.0 * key, 0.0) for key in range(48)], "key int, x double, y double"
    )
    df = spark.range(95).selectExpr("double(id) AS x", "0D AS y")
    joined_df = geo.join_nearest_site(
        df, sites_df, {"key": "site"}, "away", ["x", "y"], keep_ties
    )
    expected = [(x, x // 2) for x in range(95)]
    expected += [(x, x // 2 + 1) for x in range(1, 95, 2) if keep_ties]
    assert_rows_equal(joined_df.selectExpr("int(x)", "site"), expected)
    assert "array_min" not in get_executed_plan(joined_df)
