"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from marketframe.plans import (
    coins,
    companies,
    currencies,
    inflation,
    learned,
    loads,
    quality,
    responses,
    runs,
    stocks,
    stored,
    streams,
    trades,
)

Query = Callable[..., DataFrame]

TOPICS = (
    stocks,
    inflation,
    currencies,
    companies,
    trades,
    coins,
    responses,
    quality,
    learned,
    loads,
    stored,
    streams,
    runs,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def reference_sql(name: str) -> str | None:
    """Return the DuckDB SQL for a query with its default parameters, or None if it has no SQL equivalent.

    The SQL expects the landed tables as views of the same names. It is written for clarity, not for
    scale, and the tests validate the queries against it. In a SQL file, `{{name}}` inlines another file.
    """
    sql_dir = files(__package__) / "sql"
    for path in (sql_dir / f"{name}.sql", sql_dir / "shared" / f"{name}.sql"):
        if path.is_file():
            template = path.read_text(encoding="utf-8").strip()
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{reference_sql(match[1])}\n)",
                template,
            )
    return None
