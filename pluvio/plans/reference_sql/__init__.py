"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each ``NAME.sql`` file reads the stored tables as views named after them and
returns the columns of query ``NAME``.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Every reference SQL file, by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
