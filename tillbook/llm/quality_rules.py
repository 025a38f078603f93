"""A short-circuiting cascade of heuristic quality rules, using only built-in Spark functions.

Each rule is profiled on a sample to measure its cost and which documents it rejects. The rules then
run in order of rejection rate per unit cost, and evaluation stops at a document's first failure.
Most thresholds come from Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import bind, bounded_sample, text_or_empty
from tillbook.llm.text_measures import MEASURES
from tillbook.scratch import checkpoint


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate that receives a text's `MEASURES`, keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost and rejection rate on the sampled rows that passed all earlier rules."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Create a rule that rejects a text if one measure exceeds `max_percent` percent of another."""
    return Rule(
        name,
        lambda measures: 100 * measures[numerator]
        > max_percent * measures[denominator],
    )


TOO_SHORT = Rule("too_short", lambda measures: measures["n_words"] < 50)
REPETITIVE = make_ratio_rule("repetitive", "n_repeat_words", "n_words", 50)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "short_words", lambda measures: measures["word_chars"] < 3 * measures["n_words"]
    ),
    Rule(
        "long_words", lambda measures: measures["word_chars"] > 10 * measures["n_words"]
    ),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10),
    make_ratio_rule("letterless_words", "n_letterless_words", "n_words", 20),
    make_ratio_rule("capitals", "n_capitals", "word_chars", 50),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 30),
    make_ratio_rule("bullet_lines", "n_bullet_lines", "n_lines", 90),
    make_ratio_rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", 30),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = ("n_words",),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add the `reported` measures, `kept` and `rejected_by` (the first failed rule, or null).

    Other measures are computed only for documents that reach a rule that needs them. Rule order is
    based on timings from at most `sample_rows` rows, so `rejected_by` may vary between runs for a
    text that fails several rules; `kept` is deterministic. Rows are evaluated independently, without
    a shuffle. All measures are 0 for null and empty texts, and a null rule result counts as a pass.
    """
    cascade = plan_cascade(docs, rules, reported, sample_rows)
    measures = _measure_columns(text_or_empty(), reported)
    failures = [F.when(step.rule.rejects(measures), step.rule.name) for step in cascade]
    return (
        _with_measures(docs, reported)
        .withColumn("rejected_by", F.coalesce(*failures, F.lit(None).cast("string")))
        .withColumn("kept", F.isnull("rejected_by"))
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = ("n_words",),
    sample_rows: int = 1000,
) -> list[CascadeStep]:
    """Order the rules greedily by rejection rate per unit cost on the remaining sample.

    Documents rejected by an earlier rule do not count towards later ones. Rules that reject no
    further documents run cheapest first. If the input is empty, the given order is preserved.
    """
    remaining_profiles = _profile_rules(docs, rules, reported, sample_rows)
    pending_rules = dict(enumerate(rules))
    cascade = []
    while pending_rules:
        steps = {
            index: CascadeStep(
                rule,
                nanoseconds=max(
                    1.0,
                    _mean(
                        [profile[index].nanoseconds for profile in remaining_profiles]
                    ),
                ),
                rejection_rate=_mean(
                    [profile[index].rejected for profile in remaining_profiles]
                ),
            )
            for index, rule in pending_rules.items()
        }
        best_index = max(steps, key=lambda index: _step_priority(steps[index]))
        cascade.append(steps[best_index])
        del pending_rules[best_index]
        remaining_profiles = [
            profile
            for profile in remaining_profiles
            if not profile[best_index].rejected
        ]
    return cascade


def _step_priority(step: CascadeStep) -> tuple[float, float]:
    return step.rejection_rate / step.nanoseconds, -step.nanoseconds


def _mean(values: Sequence[float]) -> float:
    return sum(values) / max(len(values), 1)


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], reported: Sequence[str], sample_rows: int
) -> list:
    """Return every rule's result and execution time for each sampled document."""

    def profile_rule(rule: Rule) -> Column:
        # Read the clock on the executor to exclude job startup overhead from the timing.
        clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        timed_result = bind(
            F.col("text"),
            lambda text: F.struct(
                clock.alias("start"),
                rule.rejects(_measure_columns(text, reported))
                .eqNullSafe(True)
                .alias("rejected"),
                clock.alias("end"),
            ),
        )
        return bind(
            timed_result,
            lambda result: result.withField(
                "nanoseconds", result["end"] - result["start"]
            ),
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = checkpoint(bounded_sample(texts, "doc_id", sample_rows))
    profiles = _with_measures(sample, reported).select(
        F.array(*map(profile_rule, rules))
    )
    return [row[0] for row in profiles.collect()]


def _with_measures(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    return docs.withColumns(
        {name: MEASURES[name](text_or_empty()).cast("long") for name in names}
    )


def _measure_columns(text: Column, reported: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.col(name) if name in reported else measure(text).cast("long")
        for name, measure in MEASURES.items()
    }
