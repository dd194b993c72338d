"""SQL equivalents of the jobs, used to cross-check their results with DuckDB."""

from collections.abc import Callable
from importlib import resources


def read_equivalent_sql(job: Callable) -> str | None:
    """Read ``sql/<job name>.sql`` from the job's package, or return None if the job has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
