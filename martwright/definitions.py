"""Reference implementations of the jobs in plain DuckDB SQL.

Each job has a ``<job>.sql`` file next to its code that defines the expected result, ignoring scalability.
The tests compare the Spark output against it. A query reads the source tables as views of the same name,
and can use the shared CTEs in ``order_book_terms.sql`` or reference another job's result as ``{{ other_job }}``.
"""

import re
from functools import cache
from pathlib import Path

_SHARED_CTES_NAME = "order_book_terms"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    return sorted(_find_sql_files().keys() - {_SHARED_CTES_NAME})


def get_job_sql(job: str) -> str:
    """Return a self-contained SQL statement that computes the result of ``job``."""
    return with_shared_ctes(_read_sql(job))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` and expand its references to other jobs."""
    return f"{_read_sql(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{_expand_references(query)}\n)"


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _expand_references(query: str) -> str:
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: f"(\n{_expand_references(_read_sql(match[1]))}\n)",
        query,
    )
