"""Reference implementations of the jobs in plain DuckDB SQL.

The queries live in the ``sql`` folder next to each job. They favor clarity over performance, and the tests compare
job output against their results.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(package: str, job_name: str) -> Traversable:
    return files("fibershift") / package / "sql" / f"{job_name}.sql"


def has_statement(package: str, job_name: str) -> bool:
    """Return whether the job has a reference query.

    Jobs that are approximate, model-based, randomized or not expressible in plain SQL have none.
    """
    return _get_sql_path(package, job_name).is_file()


def expected_sql(package: str, job_name: str) -> str:
    """Return the job's self-contained reference query, which reads views named after the Parquet tables."""
    shared_sql, job_sql = (
        _get_sql_path(*location).read_text(encoding="utf-8")
        for location in (("plans", "shared_views"), (package, job_name))
    )
    return f"{shared_sql}\nSELECT * FROM (\n{job_sql})"
