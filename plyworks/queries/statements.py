"""Reference SQL statements, in DuckDB's dialect, that define the query results independently of Spark.

``sql/<query>.sql`` defines a query. It may reference the input tables and any other file in that directory by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_file(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a query as a self-contained SQL statement."""
    return prepend_ctes(_read(name))


def prepend_ctes(sql: str) -> str:
    """Prepend all SQL files that a statement depends on as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name not in ctes and has_sql_file(name):
            _collect_dependencies(_read(name), ctes)
            ctes[name] = _read(name)


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
