"""Load the reference SQL statements stored alongside the jobs.

Each statement defines a job's expected output in plain, unoptimized DuckDB SQL, and the tests
compare the job against it. A statement declares its dependencies in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the source tables."""
    return with_dependency_ctes(_text(name))


def with_dependency_ctes(sql: str) -> str:
    """Prepend the query's direct and transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _text(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"(?m)^-- uses: (.+)$", sql)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )
