"""Reference SQL, in DuckDB's dialect, that defines the queries' exact columns independently of Spark."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql``, a statement over the tables ``documents``, ``benchmark`` and ``pages``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
