"""Compare grid-based spatial searches with brute force on dense, duplicate, remote, polar and out-of-range points."""

from __future__ import annotations

import numpy as np
import pytest

from chubasco.network import queries as network
from chubasco.network.sql import UNCOVERED_STORES
from chubasco.operators.components import connected_components
from chubasco.operators.proximity import cluster_by_distance, select_independent_set
from chubasco.operators.spatial import (
    CELL_CAPACITY,
    SpatialGridIndex,
    nearest_join,
    radius_join,
)
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows, run_sql
from tests.sample_sources import write_sources

# The small capacity forces cell splitting even on these small datasets.
CAPACITIES = pytest.mark.parametrize("capacity", [CELL_CAPACITY, 6])


def _generate_points(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.normal((4.6, -74.1), 0.03, (60, 2)),
            rng.normal((4.6, -74.1), 0.00002, (15, 2)),
            np.tile((4.61, -74.12), (12, 1)),
            (rng.normal((-16, 180), 0.03, (30, 2)) + 180) % 360 - 180,
            np.column_stack([rng.uniform(89.95, 90, 20), rng.uniform(-180, 180, 20)]),
            rng.normal(rng.uniform(-60, 60, 2), 0.02, (25, 2)),
            rng.uniform(-400, 400, (25, 2)),
        ]
    )


def _make_points_df(spark, points: np.ndarray, id_column: str):
    rows = [(index, *point) for index, point in enumerate(points.tolist())]
    return create_small_dataframe(
        spark, rows, f"{id_column} bigint, lat double, lon double"
    )


def _haversine_distances(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    haversines = np.sin(np.radians(targets[None, :] - origins[:, None]) / 2) ** 2
    cosines = np.outer(
        np.cos(np.radians(origins[:, 0])), np.cos(np.radians(targets[:, 0]))
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.clip(haversines[..., 0] + cosines * haversines[..., 1], 0, 1))
        )
    )


def _group_nodes_by_label(labels) -> set[frozenset]:
    labels = list(labels)
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


@CAPACITIES
@pytest.mark.parametrize("k", [1, 3])
def test_nearest_join_matches_brute_force(spark, k, capacity):
    origins = _generate_points(1)
    targets = _generate_points(2)
    distances_km = _haversine_distances(origins, targets)
    ranks = 1 + np.array([np.searchsorted(np.sort(row), row) for row in distances_km])
    expected = [
        (int(i), int(j), float(distances_km[i, j]), int(ranks[i, j]))
        for i, j in np.argwhere(ranks <= k)
    ]
    result_df = nearest_join(
        _make_points_df(spark, origins, "origin"),
        _make_points_df(spark, targets, "target"),
        k,
        capacity=capacity,
    )
    assert_rows(result_df.drop("lat", "lon"), expected)


@CAPACITIES
def test_nearest_join_matches_only_within_join_key(spark, capacity):
    origins = _generate_points(3)
    targets = _generate_points(4)
    distances_km = _haversine_distances(origins, targets)
    distances_km[
        (np.arange(len(origins)) % 4)[:, None] != np.arange(len(targets)) % 3
    ] = np.inf
    expected = np.argwhere(
        np.isfinite(distances_km)
        & (distances_km == distances_km.min(axis=1, keepdims=True))
    ).tolist()
    result_df = nearest_join(
        _make_points_df(spark, origins, "origin").selectExpr("*", "origin % 4 AS day"),
        _make_points_df(spark, targets, "target").selectExpr("*", "target % 3 AS day"),
        by=["day"],
        capacity=capacity,
    )
    assert_rows(result_df.select("origin", "target"), expected)


def test_nearest_join_with_fewer_than_k_targets_returns_all_including_antipode(spark):
    origins = np.array([[0.0, 0]])
    targets = np.array([[0.0, 180], [0, 1]])
    result_df = nearest_join(
        _make_points_df(spark, origins, "origin"),
        _make_points_df(spark, targets, "target"),
        3,
    )
    assert_rows(result_df.select("target", "distance_rank"), [(1, 1), (0, 2)])


def test_nearest_candidates_prunes_distant_dense_cluster(spark):
    rng = np.random.default_rng(5)
    origins_df = _make_points_df(spark, rng.normal((40, 10), 0.05, (50, 2)), "origin")
    grid_index = SpatialGridIndex(
        _make_points_df(spark, rng.normal((45, 20), 0.05, (4000, 2)), "target"),
        capacity=16,
    )
    assert grid_index.nearest_candidates(origins_df, 1).count() < 50 * 40


@CAPACITIES
@pytest.mark.parametrize("radius", [5.0, 3000.0])
def test_radius_join_matches_brute_force(spark, radius, capacity):
    origins = _generate_points(6)
    targets = _generate_points(7)
    result_df = radius_join(
        _make_points_df(spark, origins, "origin"),
        _make_points_df(spark, targets, "target"),
        radius,
        capacity,
    )
    assert_rows(
        result_df.select("origin", "target"),
        np.argwhere(_haversine_distances(origins, targets) <= radius).tolist(),
    )


@CAPACITIES
def test_cluster_by_distance_matches_brute_force(spark, capacity):
    chain = np.column_stack([np.full(60, 10.0), 179.3 + 0.025 * np.arange(60)])
    points = np.concatenate([_generate_points(8), chain])
    adjacency = reachability = _haversine_distances(points, points) <= 3
    for _ in range(9):
        reachability = reachability @ reachability
    result_rows = cluster_by_distance(
        _make_points_df(spark, points, "point"), 3.0, capacity
    ).collect()
    assert _group_nodes_by_label(
        (row.point, row.cluster) for row in result_rows
    ) == _group_nodes_by_label(enumerate(reachability.argmax(axis=1)))
    assert {row.point: row.neighbours for row in result_rows} == dict(
        enumerate(adjacency.sum(axis=1) - 1)
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-1, -leaf) for leaf in range(2, 50)]
        + [(2**62, 2**62)]
    )
    result_rows = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert _group_nodes_by_label(result_rows) == {
        frozenset(range(301)),
        frozenset(range(-49, 0)),
        frozenset([2**62]),
    }


def _assert_spaced_cover(
    points: np.ndarray, selected_indices: list[int], radius: float
) -> None:
    distances_km = _haversine_distances(points, points[selected_indices])
    assert (distances_km.min(axis=1) <= radius).all()
    assert (distances_km[selected_indices] <= radius).sum() == len(selected_indices)


def test_independent_set_covers_all_points_and_is_unaffected_by_partitioning(spark):
    points = _generate_points(9)
    points_df = _make_points_df(spark, points, "point")
    selected, selected_after_repartition = (
        sorted(row.point for row in select_independent_set(df, "point", 2.0).collect())
        for df in (points_df, points_df.repartition(3))
    )
    _assert_spaced_cover(points, selected, 2.0)
    assert selected == selected_after_repartition


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_planned_sites_serve_exactly_the_uncovered_stores(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    uncovered = (
        run_sql(source_dir, UNCOVERED_STORES).to_pandas().sort_values("tienda_id")
    )
    store_ids = uncovered.tienda_id.tolist()
    points = uncovered[["lat", "lon"]].to_numpy()
    site_plan_df = network.sensor_site_planning(spark, source_dir)
    site_indices = sorted(
        {store_ids.index(row.site_id) for row in site_plan_df.collect()}
    )
    _assert_spaced_cover(points, site_indices, 2.0)
    distances_km = _haversine_distances(points, points[site_indices])
    nearest_site_ids = [
        store_ids[site_indices[index]] for index in distances_km.argmin(axis=1)
    ]
    assert_rows(
        site_plan_df,
        zip(
            store_ids,
            uncovered.current_km,
            nearest_site_ids,
            distances_km.min(axis=1).tolist(),
        ),
    )


def test_every_store_is_assigned_a_site_when_no_sensors_exist(spark, tmp_path):
    stores = [(1, 1, 1, 1, "0, 0"), (2, 1, 1, 1, "0, 1")]
    site_plan_df = network.sensor_site_planning(
        spark, write_sources(tmp_path, {"tiendas": stores})
    )
    assert_rows(site_plan_df, [(1, None, 1, 0.0), (2, None, 2, 0.0)])
