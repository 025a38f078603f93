"""Helpers for small test corpora. All words, insults and malformed texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.statements import load_statement

_SYLLABLES = "ba do fi gu ka le mi no pu ra se ti vo wu ya ze".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    score features vote fitted prediction probability value result row_key row Copy copies size
    kept n_words n_lines n_tokens node group shard token_ids weight odd.name
""".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words with almost no repeated trigrams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 80) -> str:
    """Generate `count` words of text, with eight words per sentence and three sentences per line."""
    word_list = words(seed, count)
    sentences = [
        " ".join(word_list[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\n\nline\r\nline\r\n\n",
    "no break em\x1cfile\x85next line \x00 nul",
    "Ünï ÇÖDÉ İ ß 日本語のテキスト 👩‍👩‍👧 é ▁sign",
    "it's  we'll\n\n  they've <|endoftext|> 12345 a\t\tb \n c\n'd",
    "x" * 20_000,
    generate_text(1, 30_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, following the reference definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], with_conflicts: bool = True
) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding conflicting columns by default."""
    padded = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(_table(padded))
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
        if with_conflicts
        else docs
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return the edge-case rows plus a duplicate row, a reused id and two rows with null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[3],
        (first_id, generate_text(2)),
        (None, generate_text(3)),
        (None, None),
    ]


def write_documents(data_dir: Path, texts: Sequence[str | None]) -> str:
    """Write the texts to `documents.parquet` in `data_dir` and return the directory path."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    pq.write_table(_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir: Path | str) -> list[str]:
    """Read the document texts from `data_dir`."""
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(load_statement(name)).to_arrow_table()


def held_out_balanced_accuracy(
    scores: DataFrame, data_dir: Path, label_col: str
) -> float:
    """Compute balanced accuracy (mean per-class recall) on the held-out documents."""
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    held_out = scores.where("held_out").toArrow().to_pandas().merge(labels, on="doc_id")
    return (
        (held_out["predicted"] == held_out[label_col])
        .groupby(held_out[label_col])
        .mean()
        .mean()
    )


def _table(rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
