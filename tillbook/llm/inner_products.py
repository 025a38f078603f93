"""Exact search by inner product in blocks: the reranking step, and the yardstick for recall."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCHES_SCHEMA = "query_id long, vec_id long, score double"

Vectors = tuple[np.ndarray, np.ndarray]

_QUERY_BATCH_SIZE = 256


def as_vectors(rows: pa.RecordBatch | pa.Table) -> Vectors:
    """The `vec_id` of some rows, and their equally long `embedding` as a matrix."""
    table = pa.table(rows)
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def top_k_in_block(
    queries: Vectors, block: Vectors, k: int
) -> Iterator[pa.RecordBatch]:
    """Each query's `k` best matches in a block, other than its own id.

    A matrix product makes the shortlist. Its last digits depend on a row's place in the block, so
    the scores are summed again from left to right, and equal vectors tie in any block.
    """
    (query_ids, query_matrix), (ids, matrix) = queries, block
    rounding = 1e-12 * np.linalg.norm(matrix, axis=1).max()

    def best(
        query_id: int, query: np.ndarray, rough: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_other = ids != query_id
        rough[~is_other] = -np.inf
        bar = np.partition(rough, -k)[-k] if len(ids) > k else -np.inf
        shortlist = np.flatnonzero(
            is_other & (rough >= bar - rounding * np.linalg.norm(query))
        )
        scores = (matrix[shortlist] * query).cumsum(axis=1)[:, -1]
        order = np.lexsort((ids[shortlist], -scores))[:k]
        return np.full(len(order), query_id), ids[shortlist[order]], scores[order]

    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        lot = slice(start, start + _QUERY_BATCH_SIZE)
        found = map(
            best, query_ids[lot], query_matrix[lot], query_matrix[lot] @ matrix.T
        )
        columns = [np.concatenate(column) for column in zip(*found)]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge the blocks' matches into each query's `k` best. Tasks send on only their own best."""
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(nearest_first).alias("rank")
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def exact_neighbours(candidates: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """The true neighbours of a few queries, by a scan of all candidates."""

    def scan(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield from top_k_in_block(queries, as_vectors(block), k)

    return merge_top_k(
        candidates.select("vec_id", "embedding").mapInArrow(scan, MATCHES_SCHEMA), k
    )
