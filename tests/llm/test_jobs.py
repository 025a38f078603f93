"""Tests for running jobs on minimal input and from the command line."""

import runpy
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import write_documents
from tests.support import collect_sorted_rows
from tillbook.catalog import discover_jobs
from tillbook.llm import jobs

TEXT_JOBS = [
    job for job in discover_jobs(jobs).values() if job is not jobs.embedding_neighbours
]


@pytest.fixture(scope="module")
def wordless_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wordless")
    labels = {"doc_id": range(4), "quality": [1, 1, 0, None], "toxic": [1, 0, 1, None]}
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return write_documents(data_dir, [None, "", " \n", None])


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_job_handles_corpus_without_words(spark, wordless_dir, job):
    result = job(spark, wordless_dir).drop("grown_shard").dropna()
    assert [row[0] for row in collect_sorted_rows(result)] == [0, 1, 2, 3]


def test_toxicity_model_trains_on_two_labelled_texts(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [0, 1], "toxic": [1, 0]}), tmp_path / "labels.parquet"
    )
    scores = jobs.toxicity_scores(
        spark, write_documents(tmp_path, ["one text", "other text"])
    )
    assert (
        collect_sorted_rows(scores, "held_out", "score")
        == [(False, pytest.approx(0.5))] * 2
    )


def test_cli_runs_job_with_options(spark, wordless_dir, monkeypatch, capsys):
    monkeypatch.setattr(
        sys, "argv", ["", "shard_manifest", wordless_dir, "--shards", "2"]
    )
    runpy.run_module("tillbook.llm", run_name="__main__")
    assert capsys.readouterr().out.count("|bytes|") == 4
