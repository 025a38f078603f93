"""Tests for Hilbert keys and approximate nearest-neighbour search against brute force."""

import logging
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.neighbours import CurveSearchConfig, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(
    neighbours: list[tuple], matrix: np.ndarray, query_stride: int, k: int
) -> float:
    """Compute recall@k against brute force, asserting that scores and ordering are exact."""
    hits = []
    for query in range(0, len(matrix), query_stride):
        scores = (matrix.astype(float) * matrix[query]).cumsum(axis=1)[:, -1]
        exact_order = [n for n in np.argsort(-scores, kind="stable") if n != query]
        query_rows = [row for row in neighbours if row[0] == query]
        ids = {row[2] for row in query_rows}
        ranked_ids = enumerate((n for n in exact_order if n in ids), 1)
        assert len(query_rows) == k and query_rows == [
            (query, rank, n, scores[n]) for rank, n in ranked_ids
        ]
        hits += [n in ids for n in exact_order[:k]]
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    table = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    neighbours = collect_sorted_rows(jobs.embedding_neighbours(spark, str(data_dir)))
    assert recall(neighbours, np.stack(table["embedding"].to_numpy()), 20, 20) >= 0.9


def test_clustered_vectors_use_narrow_windows_despite_many_duplicates(
    large_spark, caplog
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 24))[rng.integers(100, size=6000)]
    matrix = centres + 0.05 * rng.normal(size=centres.shape)
    matrix *= rng.uniform(0.9, 1.1, (6000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32)
    vectors = large_spark.createDataFrame(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    config = CurveSearchConfig(block_rows=32, sample_rows=500, sample_queries=60)
    with caplog.at_level(logging.INFO, "tillbook.llm.neighbours"):
        neighbours = collect_sorted_rows(
            nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 10, config)
        )
    assert recall(neighbours, matrix, 50, 10) >= 0.9
    window_radius, n_candidates = caplog.records[-1].args
    assert window_radius < 0.02 * n_candidates


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (4, [-1.0]),
        (2, [2.0, -5.0]),
    ]
    rows += [(5, None), (6, []), (7, [0.0, -0.0]), (8, [1.0, None]), (None, [9.0, 9.0])]
    rows += [(9, [float("nan"), 1.0]), (10, [float("-inf"), 1.0]), (0, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumn(
        "is_query", F.lit("mine")
    )
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id % 5 = 0"), 20)
    assert collect_sorted_rows(neighbours) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_other_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    neighbours = nearest_neighbours(vectors, vectors, 3)
    assert (neighbours.columns, neighbours.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
