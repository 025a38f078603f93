"""End-to-end tests for the corpus pipeline. The toxic phrase and boilerplate are synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, edge_case_rows, generate_text
from tillbook import Warehouse

BANNER = "Accept all cookies"
TOXIC_IDS = range(0, 200, 5)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (n, f"{generate_text(n)}{' You snorgle!' * (n in TOXIC_IDS)}\n{BANNER}")
        for n in range(200)
    ]
    rows += [
        (200, generate_text(6)),
        (201, generate_text(7) + " Edited."),
        (202, BANNER),
        *edge_case_rows(),
    ]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ("a", "b", None)[index % 3],
            "n_chars": None if text is None else len(text),
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine"),
        }
        for index, (doc_id, text) in enumerate(rows)
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC_IDS)} for n in range(170)]
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(documents), data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return data_dir


@pytest.fixture(scope="module")
def stages(spark, folder):
    """Run the pipeline and return the input rows and each stage's output rows, keyed by name."""
    warehouse = Warehouse(spark, str(folder / "stages"))
    corpus_pipeline.run(spark, str(folder), warehouse.root)
    tables = {
        name: warehouse.read(name).toArrow() for name, _ in corpus_pipeline.STAGES
    }
    tables["input"] = pq.read_table(folder / "documents.parquet")
    return {name: table.to_pylist() for name, table in tables.items()}


def ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == set(TOXIC_IDS)


def test_line_dedup_removes_banner_without_dropping_documents(stages):
    assert len(stages["line_dedup"]) == len(stages["toxicity"])
    cleaned = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in stages["line_dedup"]
    }
    assert (cleaned[1], cleaned[202]) == (
        (generate_text(1), len(generate_text(1))),
        ("", 0),
    )


def test_near_dedup_keeps_one_document_per_group(stages):
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == {200, 201}
    assert [row["doc_id"] for row in stages["near_dedup"]].count(9003) == 1


def test_mixing_upsamples_and_downsamples_documents(stages):
    assert ids(stages["mixing"]) < ids(stages["near_dedup"])
    assert len(stages["mixing"]) > len(ids(stages["mixing"]))


def test_encoding_round_trips_every_mixed_row(stages):
    digests = (
        hashlib.sha256(row["text"].encode()).hexdigest() for row in stages["mixing"]
    )
    assert sorted(row["decoded_sha256"] for row in stages["byte_bpe"]) == sorted(
        digests
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_other_columns_pass_through(stages, name):
    assert list(stages[name][0]) == list(stages["input"][0])
    assert {
        row[column] for row in stages[name] for column in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(folder / name).slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
