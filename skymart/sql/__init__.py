"""DuckDB statements that state what some queries return, used to cross-check them.

Each ``<name>.sql`` file beside this module computes the result of the job of
the same name straight from the source tables (registered as views named
after them), without reusing the Spark code.  ``{warehouse}`` in a statement
stands for the common table expressions of ``shared/warehouse.sql``.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Statement text per job name."""
    out = {}
    warehouse = (resources.files(__package__) / "shared" / "warehouse.sql").read_text().rstrip()
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text().replace("{warehouse}", warehouse)
    return out
