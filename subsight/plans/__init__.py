"""Runnable queries: each takes a session and the folder of input tables."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of a reference SQL file shipped beside a query's code."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
