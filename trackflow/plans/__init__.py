"""The jobs: daily ingest, cleaning, classification and publishing, plus reports built on them."""

from __future__ import annotations

from pathlib import Path


def reference_sql(*names: str) -> dict[str, str]:
    """DuckDB statements, kept beside the jobs as ``{name}.sql``, that state what the named queries
    return over the input tables registered as views under their table names."""
    here = Path(__file__).parent
    return {name: (here / f"{name}.sql").read_text() for name in names}
