"""Tests comparing nearest-centroid search and k-means with brute-force reference implementations."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backspool.llm import jobs
from backspool.llm.clustering import (
    Centroids,
    Quantizer,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from tests.builders import table, values
from tests.llm.texts import assert_matches_sql

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
LATTICE = Quantizer(dimensions=3, scale=4)


def reference_nearest_centroid(
    point: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )[::-1]


def reference_k_means(
    rows: list[tuple], n_clusters: int, n_rounds: int
) -> tuple[list, list]:
    points = [
        (vec_id, [math.floor(LATTICE.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    candidates = [
        (vec_id is None, hashlib.sha256(f"0:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in points
    ]
    centroids = [point for _, _, point in sorted(candidates)[:n_clusters]]
    for _ in range(n_rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[reference_nearest_centroid(point, centroids)[0]].append(point)
        centroids = [
            [sum(coords) // len(members) for coords in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *reference_nearest_centroid(point, centroids))
        for vec_id, point in points
    ]


POINTS = st.lists(
    st.lists(
        st.integers(-2, 2) | st.sampled_from([-LATTICE.reach, LATTICE.reach]),
        min_size=3,
        max_size=3,
    ),
    min_size=1,
)


@settings(deadline=None)
@given(POINTS, POINTS)
def test_finds_first_nearest_centroid_including_at_quantization_limits(
    centroids, points
):
    actual = Centroids(LATTICE, np.array(centroids)).nearest(np.array(points))
    assert actual.tolist() == [
        reference_nearest_centroid(point, centroids)[0] for point in points
    ]


@pytest.mark.parametrize(
    ("n_rows", "n_clusters", "n_rounds"),
    [(200, 12, 4), (3, 40, 2), (30, 1, 1), (30, 5, 0)],
)
def test_k_means_matches_reference(spark, as_if_large, n_rows, n_clusters, n_rounds):
    rng = random.Random(n_rows)
    rows = [
        (i, [0.5] * 3 if i % 3 == 0 else [rng.uniform(-1, 1) for _ in range(3)])
        for i in range(n_rows)
    ]
    rows += [rows[1], (2, [0.9, -0.9, 0.0]), (None, [-0.01, 0.0, 0.26])]
    invalid_vectors = [
        None,
        [],
        [1.0] * 2,
        [1.0] * 50_000,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, 0.0, -math.inf],
    ]
    vectors_df = table(
        spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, start=1000)]
    ).repartition(5)

    centroids = fit_centroids(
        vectors_df, n_clusters, n_rounds=n_rounds, lattice=LATTICE
    )
    expected_centroids, expected = reference_k_means(rows, n_clusters, n_rounds)
    assigned_df = assign_clusters(vectors_df, centroids)
    assert sorted(
        values(assigned_df, "vec_id", "cluster", "distance"), key=repr
    ) == sorted(expected, key=repr)
    assert values(describe_clusters(assigned_df, centroids)) == [
        (
            i,
            centroid,
            sum(c == i for _, c, _ in expected),
            sum(d for _, c, d in expected if c == i),
        )
        for i, centroid in enumerate(expected_centroids)
    ]


def test_extra_columns_pass_through_regardless_of_name(spark):
    names = ["id", "point", "row", "placed", "a.b c"]
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [0.0, 0.0, 1.0])]).withColumns(
        {name: F.lit(name) for name in [*names, "cluster"]}
    )
    assigned_df = assign_clusters(
        vectors_df, fit_centroids(vectors_df, lattice=LATTICE)
    )
    assert values(assigned_df) == [(1, [0.0, 0.0, 1.0], *names, 0, 0)]


def test_empty_input_produces_no_centroids(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    centroids = fit_centroids(empty_df, lattice=LATTICE)
    assert describe_clusters(assign_clusters(empty_df, centroids), centroids).isEmpty()
    assigned_df = assign_clusters(
        table(spark, VECTOR_SCHEMA, [(1, [0.0] * 3)]), centroids
    )
    assert values(assigned_df, "cluster", "distance") == [(None, None)]


def test_rejects_out_of_range_values_and_too_many_clusters(spark):
    with pytest.raises(Exception, match="choose a smaller scale"):
        fit_centroids(
            table(spark, VECTOR_SCHEMA, [(1, [1e30, 0.0, 0.0])]), lattice=LATTICE
        )
    with pytest.raises(ValueError, match="bisectors"):
        fit_centroids(table(spark, VECTOR_SCHEMA, []), 10_000)


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.cluster_embeddings(spark, sample_dir),
        "cluster_embeddings.sql",
        sample_dir,
        "embeddings",
    )
