"""Reference SQL, one file per query, stating in plain joins what each query returns.

The tests run these in DuckDB over the same Parquet tables and compare with the Spark
jobs, so the pre-aggregated Spark plans are checked against the naive join form.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (FOLDER / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))
