"""DuckDB reference queries for the jobs, run against views named after the site's tables.

The queries favour readability over performance and share no code with the Spark jobs. In a query,
`$name` expands to the contents of `name.sql`: another job's query or a fragment from `shared_sql`.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = "shared_sql"
_REFERENCE_PATTERN = re.compile(r"\$([a-z][a-z_]+)")


def load_job_statements() -> dict[str, str]:
    """Return the fully expanded SQL for each job that has a reference query, keyed by job name."""
    sql_paths = {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }

    def expand(name: str) -> str:
        sql = sql_paths[name].read_text(encoding="utf-8")
        return _REFERENCE_PATTERN.sub(lambda match: f"(\n{expand(match[1])})", sql)

    return {
        name: expand(name)
        for name, path in sql_paths.items()
        if path.parent.name != _SHARED_SQL_DIR
    }
