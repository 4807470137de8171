"""Entry points for all jobs and reports: `plan(spark, folder)` reads a snapshot folder and returns a DataFrame.

Plans that write data take a warehouse as their third argument and default to a temporary one.
Where a plan can be expressed in SQL, `sql/<plan>.sql` holds a DuckDB reference query for independent validation.
The other SQL files compute the exact values used to evaluate estimates and models.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from sectorpulse.plans import industries, loading, models, quality, sales, streams

_SQL_DIR = files(__name__) / "sql"


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: plan
        for module in (loading, streams, industries, sales, quality, models)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_expected_sql(plan_name: str) -> bool:
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Build the full DuckDB query for `sql/<name>.sql`, which reads views named after the snapshot's tables.

    Each `FROM <other>` placeholder is replaced with the contents of `sql/<other>.sql` as a subquery.
    """
    query = re.sub(
        r"FROM <(\w+)>",
        lambda match: f"FROM (\n{_read_sql_file(match[1])})",
        _read_sql_file(name),
    )
    return f"{_read_sql_file('shared_steps')}SELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text("utf-8")
