"""Reference implementations of the corpus queries in plain DuckDB SQL, where possible.

The statements favor obvious correctness over speed, and the tests compare query results against
them. Some cover only the columns that do not depend on algorithm-specific decisions.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Return the SQL in `sql/<name>.sql`, which references the corpus tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
