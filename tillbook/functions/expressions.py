"""General expression helpers: typed literals and a guard against repeated evaluation."""

import datetime
import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: datetime.date | None) -> Column:
    """Build a date literal that keeps its type when null."""
    return F.lit(day and day.isoformat()).cast("date")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    values_json = json.dumps([str(value) for value in values])
    return F.from_json(F.lit(values_json), "array<string>").cast(
        f"array<{element_type}>"
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark cannot inline it into later filters or lambdas."""
    return F.explode(F.array(expr))
