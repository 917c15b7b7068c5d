"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and reads the input tables as
views named `impressions`, `users`, `campaigns`, `answers`, `forecasts`,
`model_scores` and `campaign_plans`. Tests run them to check the Spark jobs' values.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
