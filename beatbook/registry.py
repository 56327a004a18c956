"""Registry of named queries and their SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans import incremental
from beatbook.plans.cases import queries as cases
from beatbook.plans.dashboard import queries as dashboard
from beatbook.plans.demand import queries as demand
from beatbook.plans.ingest import queries as ingest
from beatbook.plans.insights import queries as insights
from beatbook.plans.places import queries as places
from beatbook.plans.quality import queries as quality
from beatbook.plans.training import queries as training
from beatbook.plans.warehouse import queries as warehouse
from beatbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    quality,
    warehouse,
    insights,
    cases,
    places,
    demand,
    training,
    dashboard,
    streaming,
)
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules and ``incremental_refresh``, keyed by name."""
    queries = {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
    return queries | {"incremental_refresh": incremental.incremental_refresh}


@cache
def sql_files() -> dict[str, Path]:
    """Return the library's SQL files, keyed by name. Most define a named query; the rest are shared CTEs."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_equivalent_sql(name: str) -> str:
    """Build a single DuckDB statement over the input tables that is equivalent to the query ``name``.

    Each file declares its dependencies in a ``-- uses:`` line; they become common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in (
            ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
