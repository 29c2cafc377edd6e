"""Reference SQL for the queries whose result SQL can state, in DuckDB's dialect.

Each text reads the tables as views under their own names (``drive_days``,
``drive_models``, ``svm_classifiers``, ``report_lines``). Tests compare the
Spark jobs against these texts.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
