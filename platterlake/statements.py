"""Reference implementations of the queries in plain DuckDB SQL. The tests compare the Spark results against them.

Each statement lives in the ``sql`` directory of its query's package, references the stored tables by name, and may
use the CTEs defined in ``operators/sql/shared_terms.sql``.
"""

from importlib.resources import files


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def load_statement(package: str, name: str) -> str:
    """Load ``<name>.sql`` from a package, such as ``platterlake.fleet``, and prepend the shared CTEs."""
    return f"WITH\n{_read_sql_file('platterlake.operators', 'shared_terms')}SELECT * FROM (\n{_read_sql_file(package, name)})"


def list_statement_names(package: str) -> list[str]:
    """Return the sorted names of a package's SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql") for entry in (files(package) / "sql").iterdir()
    )
