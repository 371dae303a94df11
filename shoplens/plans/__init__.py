"""Ready-made reports over the shop's tables.

Each report is a function of a :class:`shoplens.sources.ShopTables` bundle returning a
lazy DataFrame. Where a report's result can be stated in plain SQL, the SQL sits
beside this package as ``<report>.sql``, written against the stored table names, and
the test suite runs it in DuckDB to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The plain-SQL statement of a report's result, or KeyError when it has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    if not path.is_file():
        raise KeyError(name)
    return path.read_text()


def reports_with_sql() -> list[str]:
    """Names of all reports that ship a plain-SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
