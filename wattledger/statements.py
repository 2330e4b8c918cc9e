"""Reference implementations of the queries in plain DuckDB SQL.

A package has one `sql/<query>.sql` for each query with an exact result, and `sql/accuracy/` holds
the ground truth that its estimates are scored against. The statements aim to be obviously correct
rather than fast, and the tests compare the Spark jobs against them. They read the input tables and
the views in `shared_views.sql`.
"""

from importlib.resources import files


def load_statements(package: str, folder: str = "sql") -> dict[str, str]:
    """Load a package folder's SQL files with the shared views prepended, keyed by file stem."""
    views = (files("wattledger") / "shared_views.sql").read_text("utf-8")
    return {
        path.name.removesuffix(
            ".sql"
        ): f"{views}SELECT * FROM (\n{path.read_text('utf-8')})"
        for path in sorted(
            (files(package) / folder).iterdir(), key=lambda path: path.name
        )
        if path.name.endswith(".sql")
    }
