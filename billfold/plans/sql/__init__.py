"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file reads the input tables as views named after them and
returns the rows query ``NAME`` must return; the test suite compares both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
