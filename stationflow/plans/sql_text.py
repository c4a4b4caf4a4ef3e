"""SQL templating helpers that generate per-column clauses for the reference queries."""

from collections.abc import Iterable

ERROR_METRICS = "avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"


def expand_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column name for ``$`` in the template and join the results."""
    return separator.join(template.replace("$", name) for name in columns)


def means_by_key(
    source_sql: str, columns: Iterable[str], keys: str = "station, ts"
) -> str:
    """Build a query that averages the columns by key, excluding rows with a null timestamp."""
    return f"""
        SELECT {keys}, {expand_per_column("avg($) AS $", columns)} FROM ({source_sql})
        WHERE ts IS NOT NULL GROUP BY {keys}
    """
