"""Helpers that write the reference SQL kept beside each job.

The SQL states, in plain DuckDB, what a job returns over the raw tables;
tests run both and compare.  NaN is read as missing, as in the jobs.
"""

from __future__ import annotations


def nz(c: str) -> str:
    """The column with NaN read as NULL."""
    return f'(CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END)'


def cols(names: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in names)


def clean_view(table: str, doubles: list[str], others: list[str]) -> str:
    """SELECT of ``table`` with NaN turned into NULL in ``doubles``."""
    parts = [f'"{c}"' for c in others] + [f'{nz(c)} AS "{c}"' for c in doubles]
    return f"SELECT {', '.join(parts)} FROM {table}"
