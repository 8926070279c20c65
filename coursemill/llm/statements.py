"""DuckDB reference SQL for the exact corpus jobs, run against views named after the tables.

The statements compare all pairs, so they are only suitable for small samples. They assume that ids
are unique and all vectors have the same dimension.
"""

from pathlib import Path


def load_statement(job_name: str) -> str:
    """Read `<job_name>.sql` from this module's directory."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")
