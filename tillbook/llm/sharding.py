"""Size-balanced sharding that keeps identical texts in the same shard.

Groups of identical texts are sorted by hash, which also randomises the corpus order, and split into
contiguous ranges that minimise the largest shard's size in bytes. Spark computes the groups' running
totals. The boundary search then fetches only small ranges around the byte offsets that it probes.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import array_literal
from tillbook.llm.frames import bind, text_or_empty
from tillbook.llm.minimax import GroupLayout, find_split_offsets, find_min_capacity
from tillbook.operators.ordering import with_row_number, with_running_total
from tillbook.scratch import checkpoint
from tillbook.sources.warehouse import Warehouse

# Every group is at least one byte, so these limits bound the rows per fetch for any corpus.
_PAGE_BYTES = 64 << 10
_PAGES_PER_FETCH = 64


@dataclass(frozen=True)
class ShardPlan:
    """The largest shard's size in bytes, and the starting group of each shard after the first."""

    capacity: int
    first_groups: Sequence[int]

    def shard_of(self, group: Column) -> Column:
        """Return the shard for a group hash, using a binary search over the shard boundaries."""

        def build_search_expr(low: int, high: int, value: Column) -> Column:
            if low == high:
                return F.lit(low)
            middle = (low + high) // 2
            lower_branch = F.when(
                value < self.first_groups[middle], build_search_expr(low, middle, value)
            )
            return lower_branch.otherwise(build_search_expr(middle + 1, high, value))

        return bind(
            group, lambda value: build_search_expr(0, len(self.first_groups), value)
        )


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return a manifest with `doc_id`, `size`, `text_crc32`, `shard` and `slot` for every row.

    A document's size is its UTF-8 byte length plus one for a separator. Null text is treated as
    empty, with size 1 and checksum 0. `slot` is the zero-based row index within a shard. Identical
    texts are adjacent and ordered by id, nulls last; duplicate rows each get their own slot. No
    shard is empty unless there are fewer distinct texts than shards. Texts are read once and not
    shuffled, and other columns are ignored.
    """
    doc_stats = _measured(docs)
    doc_stats = doc_stats.withColumn(
        "shard", plan_shards(doc_stats, n_shards).shard_of(F.col("group"))
    )
    counts = dict(doc_stats.groupBy("shard").count().collect())
    first_row_numbers = accumulate(
        (counts.get(shard, 0) for shard in range(n_shards)), initial=1
    )
    slot = F.col("row_no") - array_literal(first_row_numbers, "bigint")[F.col("shard")]
    # The last sort key avoids skew by letting identical rows spread across many tasks.
    numbered = with_row_number(doc_stats, ["group", "doc_id", "arrival"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, output_dir: str) -> ShardPlan:
    """Write documents as Parquet to a new directory, partitioned by `shard` as in `assign_shards`."""
    plan = plan_shards(_measured(docs), n_shards)
    sharded_docs = docs.withColumn("shard", plan.shard_of(F.xxhash64(text_or_empty())))
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )
    return plan


def plan_shards(df: DataFrame, n_shards: int) -> ShardPlan:
    """Find optimal shard boundaries, in numeric `group` order, for rows with a positive `size`."""
    if n_shards < 1:
        raise ValueError("there must be one shard or more")
    groups = checkpoint(df.groupBy("group").agg(F.sum("size").alias("size")))
    n_groups, total_bytes, max_group_bytes = groups.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    if not n_groups:
        return ShardPlan(0, [])
    spans = with_running_total(groups, ["group"], "size", "end")
    # Store the spans as sorted Parquet so that each fetch prunes all but a few row groups.
    spans = Warehouse(df.sparkSession)["spans"].replace(
        spans.selectExpr("group", "end - size AS start", "end")
    )
    layout = GroupLayout(
        n_groups,
        total_bytes,
        max_group_bytes,
        _GroupSpanPager(spans, total_bytes).span_at,
    )
    capacity = find_min_capacity(layout, n_shards)
    boundary_spans = spans.filter(
        F.col("start").isin(find_split_offsets(layout, n_shards, capacity))
    )
    return ShardPlan(capacity, sorted(row.group for row in boundary_spans.collect()))


def _measured(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return checkpoint(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("group"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("arrival"),
        )
    )


class _GroupSpanPager:
    """A cache of group spans, fetched on demand in pages that cover fixed byte ranges."""

    def __init__(self, spans: DataFrame, total_bytes: int):
        self._spans = spans.select("start", "end")
        self._total = total_bytes
        self._pages: dict[int, list[tuple[int, int]]] = {}

    def span_at(self, offset: int, stride: int) -> tuple[int, int]:
        if offset // _PAGE_BYTES not in self._pages:
            prefetch_offsets = range(offset, self._total if stride > 0 else -1, stride)
            self._fetch(
                {
                    pos // _PAGE_BYTES
                    for pos in islice(prefetch_offsets, _PAGES_PER_FETCH)
                }
            )
        spans = self._pages[offset // _PAGE_BYTES]
        return spans[bisect_right(spans, offset, key=lambda span: span[0]) - 1]

    def _fetch(self, pages: set[int]) -> None:
        overlap_predicate = " OR ".join(
            f"start < {(page + 1) * _PAGE_BYTES} AND end > {page * _PAGE_BYTES}"
            for page in pages
        )
        spans = sorted(map(tuple, self._spans.filter(overlap_predicate).collect()))
        self._pages |= dict.fromkeys(pages, spans)
