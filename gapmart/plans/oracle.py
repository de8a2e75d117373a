"""Reference SQL for some queries, as DuckDB text in the .sql files beside this module."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named as the input tables."""
    files = (f for f in resources.files("gapmart.plans").iterdir() if f.name.endswith(".sql"))
    return {f.name.removesuffix(".sql"): f.read_text(encoding="utf-8") for f in sorted(files, key=lambda f: f.name)}
