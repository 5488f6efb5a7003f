"""Domain stages of the contact-fact build and its reports.

Beside each stage module lie ``<query>.sql`` files: DuckDB statements over the
source tables (registered as views under their own names) that state what the
query of that name returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB statement stating what query `name` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
