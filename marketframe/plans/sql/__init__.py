"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file computes one report from the tables registered as views under
their own names; tests run it next to the Spark job and compare results.
The as-of day is the day of the newest stored daily bar, as in the jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``{name}.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
