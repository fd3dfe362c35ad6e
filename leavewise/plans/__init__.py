"""End-to-end jobs and ready-made reports over a folder of tables.

Every report function takes ``(spark, data_dir)`` and returns a DataFrame.
Some reports carry a DuckDB statement of the same result next to their code
(``<report>.sql``); :func:`result_sql` returns it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def result_sql(name: str) -> str:
    """The DuckDB statement stating what report ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
