"""Reference SQL definitions, in the DuckDB dialect, used to validate query results."""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str, search_dirs: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` reference into a subquery."""
    for sql_dir in search_dirs:
        if (path := sql_dir / f"{name}.sql").exists():
            statement = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{load_sql_definition(match[1], search_dirs)})",
                statement,
            )
    raise FileNotFoundError(f"No SQL definition named {name}")
