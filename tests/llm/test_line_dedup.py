"""Tests for full-corpus and incremental line deduplication."""

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    read_texts,
    run_reference_query,
    write_documents,
)
from tests.support import assert_tables_equal, collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.line_dedup import LineCountStore, dedup_lines, hash_lines


def test_job_matches_reference_query(spark, sample_dir, tmp_path):
    texts = [*read_texts(sample_dir), *EDGE_CASE_TEXTS, "in ten\n" * 50_000]
    texts += [
        f"own {n}\n{' ' * n}In Ten\v\r\n\nin nine\nin nine\n{'Éé'[n % 2]}"
        for n in range(9)
    ]
    data_dir = write_documents(tmp_path, [*texts, "é"])
    assert_tables_equal(
        jobs.line_dedup_digests(spark, data_dir),
        run_reference_query(data_dir, "line_dedup_digests"),
    )


def test_each_row_counts_as_separate_document(large_spark):
    rows = [
        (1, "menu\na"),
        (1, "menu\na"),
        (None, "MENU"),
        (1, "\nb\n"),
        (2, None),
        (None, ""),
    ]
    cleaned = dedup_lines(corpus(large_spark, rows), min_documents=3, batches=1)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_dropped", "result"
    ) == [
        (1, "\nb\n", 3, 0, "mine"),
        (1, "a", 2, 1, "mine"),
        (1, "a", 2, 1, "mine"),
        (2, None, 1, 0, "mine"),
        (None, "", 1, 0, "mine"),
        (None, "", 1, 1, "mine"),
    ]


def test_empty_corpus(spark):
    assert dedup_lines(corpus(spark, [])).collect() == []


def test_store_compacts_runs_by_level_and_recovers_from_failure(
    large_spark, target, stop_at, capsys
):
    def make_batch(batch_id):
        return corpus(
            large_spark, [(batch_id, f"always\nparity {batch_id % 2}\nown {batch_id}")]
        )

    def open_store():
        return LineCountStore(large_spark, target, min_documents=3, fan_in=2)

    open_store().add(hash_lines(make_batch(0)), "day0")
    with stop_at("lines_up_to_3", load=3):
        open_store().add(hash_lines(make_batch(1)), "day1")
    levels = []
    for batch_id in range(1, 5):
        open_store().add(hash_lines(make_batch(batch_id)), f"day{batch_id}")
        levels.append(open_store().levels())
    assert levels == [[1], [1, 0], [2], [2, 0]]

    # The last batch skips the line that is already frequent in the stored runs.
    assert large_spark.read.parquet(f"{target}/lines_up_to_3/*-day4").count() == 2
    docs = make_batch(3).union(make_batch(4))
    assert collect_sorted_rows(open_store().clean(docs, hash_lines(docs)), "text") == [
        ("own 4",),
        ("parity 1\nown 3",),
    ]
    # Both runs are bucketed, so each sort-merge join shuffles only the batch side.
    open_store().frequent_lines(hash_lines(docs)).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
