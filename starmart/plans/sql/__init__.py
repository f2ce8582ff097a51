"""Reference SQL of the jobs, for DuckDB over the landed tables.

Each ``<name>.sql`` holds the final ``SELECT`` of one job; ``warehouse.sql``
defines the shared steps as common table expressions, written the plain way
(the nearest reading by join-and-rank, keys by a global ``row_number``) so that
they check the Spark plans independently.  ``<name>.sources.sql``, where present, puts
changed source tables before these steps.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "warehouse.sql"
SOURCES = ".sources.sql"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != PRELUDE and not p.name.endswith(SOURCES))


def with_steps(final: str, sources: str = "") -> str:
    """``final`` after the shared steps, which read the tables that ``sources`` defines where it names them."""
    steps = resources.files(__name__).joinpath(PRELUDE).read_text()
    return (f"WITH\n{sources},\n{steps.removeprefix('WITH')}" if sources else steps) + "\n" + final


def reference_sql(name: str) -> str:
    """Complete SQL of job ``name``: the shared steps followed by its final query."""
    folder = resources.files(__name__)
    sources = folder.joinpath(name + SOURCES)
    return with_steps(folder.joinpath(f"{name}.sql").read_text(), sources.read_text() if sources.is_file() else "")
