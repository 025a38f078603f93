"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Spark range-partitions and sorts candidates and queries along several Hilbert curves. A query is
compared with the candidates in a window around its position on each curve, and the top matches from
each window are merged and ranked by exact score. The method follows Liao, Lopez and Leutenegger,
"High Dimensional Similarity Search with Space Filling Curves" (2001).

The window size is calibrated by running a brute-force search for a sample of queries and choosing
the smallest window that reaches the target recall. Clustered vectors need only a narrow window. For
unstructured vectors the window spans much of the corpus, and the search costs as much as a
blockwise full scan.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import bounded_sample
from tillbook.llm.hilbert import Curves
from tillbook.llm.inner_products import (
    MATCHES_SCHEMA,
    as_vectors,
    top_k_in_block,
    exact_neighbours,
    merge_top_k,
)
from tillbook.operators.ordering import with_running_total
from tillbook.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the nearest neighbour search.

    The search uses `curves` Hilbert curves, each with a projection to `axes` dimensions and scaling
    fitted on at most `sample_rows` candidates. The window is calibrated to the target `recall` on
    at most `sample_queries` queries. Each task buffers `block_rows` candidates at a time.
    """

    recall: float = 0.95
    curves: int = 4
    axes: int = 16
    sample_rows: int = 4096
    sample_queries: int = 256
    block_rows: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` matches for two `vec_id, embedding` DataFrames.

    Each query gets the top `k` matches found, or all candidates if there are fewer, excluding its
    own id. The score is the double-precision inner product, with ties broken by the smaller id.
    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite
    element. Shorter vectors are zero-padded. Rows are deduplicated, and matches for an id with
    several vectors are merged. Other columns are ignored, and an empty input returns no rows.
    """
    points = _build_points(vectors, queries, k)
    n_queries, n_candidates, n_dims = points.agg(
        F.count_if("is_query"),
        F.count_if(~F.col("is_query")),
        F.max(F.size("embedding")),
    ).first()
    if not n_queries or not n_candidates:
        return merge_top_k(vectors.sparkSession.createDataFrame([], MATCHES_SCHEMA), k)
    zero = F.lit(0).cast(points.schema["embedding"].dataType.elementType)
    padding = F.array_repeat(zero, n_dims - F.size("embedding"))
    points = points.withColumn("embedding", F.concat("embedding", padding))

    sample = bounded_sample(
        points.filter("NOT is_query"), "vec_id", config.sample_rows
    ).toArrow()
    curves = Curves.fit(as_vectors(sample)[1], config.curves, config.axes, config.seed)
    indexed_points = _with_curve_positions(points, curves, n_candidates)
    radius = max(k + 1, _calibrate_window_radius(indexed_points, k, config))
    log.info("windows reach %d of %d candidates to either side", radius, n_candidates)
    return merge_top_k(
        _window_matches(indexed_points, n_candidates, radius, k, config.block_rows), k
    )


def _build_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    # Identical vectors tie, so only their `k` smallest ids, excluding the query's own, can rank.
    # Dropping the rest prevents heavily duplicated vectors from filling the windows.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        _filter_valid_vectors(vectors)
        .withColumn("seniority", duplicate_rank)
        .filter(f"seniority <= {k + 1}")
    )
    points = candidates.selectExpr(
        "vec_id", "embedding", "false AS is_query"
    ).distinct()
    points = points.unionByName(
        _filter_valid_vectors(queries).distinct().withColumn("is_query", F.lit(True))
    )
    return checkpoint(points.withColumn("point", F.monotonically_increasing_id()))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _with_curve_positions(
    points: DataFrame, curves: Curves, n_candidates: int
) -> DataFrame:
    """Add `places`, the point's position on each curve as an inclusive running candidate count."""

    @F.arrow_udf("array<binary>")
    def curve_keys(embeddings: pa.Array) -> pa.Array:
        matrix = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        return pa.array(curves.keys(matrix), pa.list_(pa.binary()))

    keyed_points = points.select(
        "point",
        "vec_id",
        (~F.col("is_query")).cast("int").alias("candidates"),
        F.posexplode(curve_keys("embedding")).alias("curve", "key"),
    )
    sort_keys = ["curve", "key", "vec_id", "candidates"]
    positions = (
        with_running_total(checkpoint(keyed_points), sort_keys, "candidates", "so_far")
        .withColumn(
            "place", F.col("so_far") - F.col("curve").cast("long") * n_candidates
        )
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("curve", "place")))["place"].alias(
                "places"
            )
        )
    )
    return checkpoint(points.join(positions, "point"))


def _calibrate_window_radius(
    indexed_points: DataFrame, k: int, config: CurveSearchConfig
) -> int:
    """Estimate the radius that reaches the target recall, using each true neighbour's best curve."""
    candidates = indexed_points.filter("NOT is_query")
    sample = checkpoint(
        bounded_sample(
            indexed_points.filter("is_query"), "vec_id", config.sample_queries
        )
    )
    query_positions = sample.selectExpr("vec_id AS query_id", "places AS origins")
    ground_truth = exact_neighbours(candidates, as_vectors(sample.toArrow()), k)
    neighbours = candidates.join(
        F.broadcast(ground_truth.join(F.broadcast(query_positions), "query_id")),
        "vec_id",
    )
    distance = F.array_min(
        F.zip_with("places", "origins", lambda pos, query_pos: F.abs(pos - query_pos))
    )
    return int(
        neighbours.agg(F.ceil(F.percentile(distance, config.recall))).first()[0] or 0
    )


def _window_matches(
    indexed_points: DataFrame, n_candidates: int, radius: int, k: int, block_rows: int
) -> DataFrame:
    """Partition each curve into blocks and search every block that overlaps a query's window."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, candidate_batches = None, []
        for block, is_query, batch in _runs(batches):
            if block != current_block:
                current_block, candidate_batches = block, []
            if is_query:
                candidates = as_vectors(pa.Table.from_batches(candidate_batches))
                yield from top_k_in_block(as_vectors(batch), candidates, k)
            else:
                candidate_batches.append(batch)

    radius_sql = f"if(is_query, {radius}L, 0)"
    start_sql = f"greatest(place - {radius_sql}, 1)"
    end_sql = f"least(place + {radius_sql}, {n_candidates}L)"
    blocks_sql = f"sequence(({start_sql} - 1) DIV {block_rows}, ({end_sql} - 1) DIV {block_rows})"
    passthrough_cols = ("vec_id", "embedding", "is_query")
    return (
        indexed_points.select(
            *passthrough_cols, F.posexplode("places").alias("curve", "place")
        )
        .selectExpr(*passthrough_cols, "curve", f"explode({blocks_sql}) AS block")
        .selectExpr(*passthrough_cols, f"curve * {n_candidates}L + block AS block")
        .repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(search_blocks, MATCHES_SCHEMA)
    )


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches into contiguous runs with the same `block` and `is_query` values."""
    for batch in batches:
        run_keys = 2 * batch["block"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for run_key, start, n_rows in zip(
            *np.unique(run_keys, return_index=True, return_counts=True)
        ):
            yield run_key // 2, bool(run_key % 2), batch.slice(start, n_rows)
