"""Line-level deduplication of boilerplate such as menus, banners and licence notices.

Document counts per line hash are stored LSM-style in sorted runs (bucketed Parquet directories).
Each new batch is sort-merge anti-joined against the runs to skip lines already known to be frequent,
and its remaining counts are appended as a level-0 run. A full level is compacted into one run at the
next level. A batch therefore shuffles only its own hashes, and each count is rewritten once per level.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.batches import Batches, as_bytes, slice_batches
from tillbook.llm.frames import bind, row_key, skew_join, text_or_empty, join_results
from tillbook.operators.joins import union_all
from tillbook.scratch import checkpoint
from tillbook.sources.stored_table import get_loads_to_compact
from tillbook.sources.warehouse import Warehouse

_KEY = ["line_hash"]


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 10,
    batches: int = 4,
    *,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents from each `text`.

    Lines are counted in `batches` batches, which does not affect the result. See
    `LineCountStore.clean` for the added columns. Use `LineCountStore` directly for incremental loads.
    """
    hashed = checkpoint(hash_lines(docs))
    store = LineCountStore(docs.sparkSession, min_documents=min_documents)
    for batch in range(batches):
        store.add(
            hashed.filter(F.pmod(F.xxhash64("row_key"), F.lit(batches)) == batch),
            str(batch),
        )
    return store.clean(docs, hashed, with_counts=with_counts)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's `row_key` and `line_hashes`: a 128-bit hash per line, or null if blank.

    Text is split on line feeds. Before hashing, lines are stripped of surrounding whitespace and
    ASCII letters are lowercased.
    """

    def compute_hashes(text: bytes) -> list[bytes | None]:
        lines = map(bytes.strip, text.lower().split(b"\n"))
        return [xxh3_128_digest(line) if line else None for line in lines]

    @F.arrow_udf("array<binary>")
    def line_hashes(batches: Batches) -> Batches:
        for texts in slice_batches(batches):
            yield pa.array(map(compute_hashes, as_bytes(texts)), pa.list_(pa.binary()))

    return docs.select(
        row_key().alias("row_key"), line_hashes(text_or_empty()).alias("line_hashes")
    )


class LineCountStore:
    """Per-line document counts across batches, stored in `folder` or the cluster's shared directory.

    A level is compacted when it reaches `fan_in` runs. Interrupted jobs are safe to retry: runs are
    committed atomically, and adding a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_documents: int = 10,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("a compaction needs two runs or more")
        # Counting stops once a line is frequent, so the runs are only valid for this threshold.
        self._table = Warehouse(spark, folder)[f"lines_up_to_{min_documents}"]
        self._is_frequent = F.col("documents") >= min_documents
        self._fan_in = fan_in

    def levels(self) -> list[int]:
        """Return the level of each active run, oldest first."""
        return [run.level for run in self._table.current_loads()]

    def add(self, hashed: DataFrame, batch_id: str) -> None:
        """Add counts from a batch of `hash_lines` output. Duplicate rows count as separate documents."""
        counts = _document_counts(hashed)
        for run in self._runs():
            counts = counts.join(run.filter(self._is_frequent), _KEY, "left_anti")
        self._table.append(counts, batch_id, bucket_by=_KEY)
        while loads := get_loads_to_compact(self._table.current_loads(), self._fan_in):
            self._table.fold(
                loads, _merge_counts(self._table.read_loads(loads)), bucket_by=_KEY
            )

    def frequent_lines(self, hashed: DataFrame) -> DataFrame:
        """Return each `line_hash` in `hashed` that reaches `min_documents` across all batches."""
        lookup_keys = _document_counts(hashed)
        matches = [run.join(lookup_keys, _KEY, "left_semi") for run in self._runs()]
        return (
            _merge_counts(union_all(matches or [lookup_keys.limit(0)]))
            .filter(self._is_frequent)
            .select(_KEY)
        )

    def clean(
        self, docs: DataFrame, hashed: DataFrame, *, with_counts: bool = True
    ) -> DataFrame:
        """Remove frequent lines from `docs`, given their `hash_lines` output.

        `with_counts` adds `n_lines` (before removal) and `n_dropped`. Blank lines are always kept.
        Empty or null text counts as one blank line and is unchanged. If every line is removed, the
        text becomes an empty string.
        """
        lines = hashed.select(
            "row_key", F.posexplode("line_hashes").alias("line", "line_hash")
        )
        retained = (
            skew_join(lines, self.frequent_lines(hashed), _KEY, "left_anti")
            .groupBy("row_key")
            .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        )
        return join_results(
            docs,
            row_key(),
            retained,
            lambda result: _build_output_columns(result, with_counts),
        )

    def _runs(self) -> list[DataFrame]:
        loads = self._table.current_loads()
        return [self._table.read_bucketed(load, _KEY).hint("merge") for load in loads]


def _document_counts(hashed: DataFrame) -> DataFrame:
    hashes = F.explode(F.array_distinct(F.array_compact("line_hashes"))).alias(
        "line_hash"
    )
    return hashed.select(hashes).groupBy(_KEY).agg(F.count("*").alias("documents"))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_KEY).agg(F.sum("documents").alias("documents"))


def _build_output_columns(retained: Column, with_counts: bool) -> dict[str, Column]:
    indices = F.coalesce(retained["lines"], F.array().cast("array<int>"))
    lines = F.split("text", "\n")
    n_lines = F.coalesce(F.array_size(lines), F.lit(1)).cast("long")
    text = bind(
        lines, lambda arr: F.array_join(F.transform(indices, lambda i: arr[i]), "\n")
    )
    counts = (
        {"n_lines": n_lines, "n_dropped": n_lines - F.size(indices)}
        if with_counts
        else {}
    )
    return {"text": F.when(F.isnotnull("text"), text), **counts}
