"""DuckDB statements that state what several jobs return, over the line
tables registered as views under their table names. They serve as an
independent check of the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
