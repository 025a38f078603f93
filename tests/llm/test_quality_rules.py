"""Tests for text metrics and the quality rule cascade."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    edge_case_rows,
    generate_text,
    read_texts,
    run_reference_query,
    words,
    write_documents,
)
from tests.support import assert_tables_equal, collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.quality_rules import (
    REPETITIVE,
    TOO_SHORT,
    Rule,
    apply_rules,
    plan_cascade,
)
from tillbook.llm.text_measures import MEASURES

SIXTY_WORDS = words(0, 60)
REJECTION_CASES = [
    (" ".join(SIXTY_WORDS[:49]), "too_short"),
    (" ".join(SIXTY_WORDS[:50]), None),
    (" ".join(SIXTY_WORDS + SIXTY_WORDS[:20]), None),
    (" ".join(SIXTY_WORDS + SIXTY_WORDS[:21]), "repetitive"),
    (" ".join(word * 3 for word in SIXTY_WORDS), "long_words"),
    (" ".join(SIXTY_WORDS) + "#" * 6, None),
    (" ".join(SIXTY_WORDS) + "#" * 7, "symbols"),
    (" ".join(SIXTY_WORDS + [str(n) for n in range(1000, 1016)]), "letterless_words"),
    (" ".join(SIXTY_WORDS).upper(), "capitals"),
    (
        "\nmenu\n".join(" ".join(SIXTY_WORDS[i : i + 10]) for i in range(0, 60, 10)),
        "repeated_lines",
    ),
    ("\n".join(f"•{word}" for word in SIXTY_WORDS), "bullet_lines"),
    ("\n".join(f"{word}..." for word in SIXTY_WORDS), "ellipsis_lines"),
]


def test_job_matches_reference_query(spark, sample_dir, tmp_path):
    texts = [
        *read_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        *(text for text, _ in REJECTION_CASES),
    ]
    data_dir = write_documents(tmp_path, texts)
    assert_tables_equal(
        jobs.rule_verdicts(spark, data_dir),
        run_reference_query(data_dir, "rule_verdicts"),
    )


@pytest.mark.parametrize(
    "measure, expected",
    [
        (
            "n_repeat_words",
            {"a a a": 0, "a a a a": 4, "a b c x a b\nc": 6, "a b c A b c": 0},
        ),
        ("n_dup_lines", {"a\na\na": 2, " \n \n\n": 0, "a\na \nA": 0}),
        ("word_chars", {"é\v👩 a b": 5}),
    ],
)
def test_measures_match_hand_computed_values(spark, measure, expected):
    actual = corpus(spark, enumerate(expected)).select(
        "text", MEASURES[measure](F.col("text"))
    )
    assert dict(actual.collect()) == expected


def test_each_rule_rejects_at_its_threshold(spark):
    docs = corpus(spark, enumerate(text for text, _ in REJECTION_CASES))
    expected = [(n, rule, rule is None) for n, (_, rule) in enumerate(REJECTION_CASES)]
    assert (
        collect_sorted_rows(apply_rules(docs), "doc_id", "rejected_by", "kept")
        == expected
    )


def test_cheaper_rule_runs_first_when_rejections_are_identical(spark):
    docs = corpus(
        spark,
        [
            (n, "la di da " * 400 if n % 2 else generate_text(n, 900))
            for n in range(200)
        ],
    )
    cheap_rule = Rule("too_long", lambda measures: measures["n_words"] > 1000)
    first_step, *later_steps = plan_cascade(docs, [TOO_SHORT, REPETITIVE, cheap_rule])
    assert (first_step.rule, first_step.rejection_rate) == (cheap_rule, 0.5)
    assert [step.rejection_rate for step in later_steps] == [0, 0]


def test_rejection_short_circuits_later_rules(spark):
    failing_rule = Rule(
        "broken", lambda measures: F.raise_error(F.lit("was run")).cast("boolean")
    )
    docs = corpus(spark, [(1, "short")]).repartition(1)
    result = apply_rules(docs, [TOO_SHORT, failing_rule], sample_rows=0)
    assert result.first().rejected_by == "too_short"


@pytest.mark.parametrize(
    "rows, kept", [(edge_case_rows(), [(9000,), (9009,), (None,)]), ([], [])]
)
def test_edge_case_rows_are_filtered_without_python_udfs_or_shuffles(
    spark, capsys, rows, kept
):
    filtered = apply_rules(corpus(spark, rows).coalesce(2)).filter("kept")
    assert collect_sorted_rows(filtered, "doc_id") == kept
    filtered.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
