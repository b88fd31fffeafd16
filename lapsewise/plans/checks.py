"""DuckDB statements of what many jobs return, kept as ``<query>.sql`` beside the jobs.

Each statement runs in DuckDB over the marketplace tables registered as views
under their own names; the tests compare every such job with its statement.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The DuckDB SQL stating the result of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_checks() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
