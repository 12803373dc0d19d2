"""Reference SQL, one file per job, stating in plain SQL what the job returns.

The SQL is written for DuckDB over views named after the tables (``case_reports``,
``report_lines``, ...). Tests run it beside the Spark job and compare the two results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of a job."""
    return (_HERE / f"{name}.sql").read_text()
