"""Reference SQL for the analyses whose result SQL can state exactly.

Each file in ``sql/`` is named after the analysis it checks and is written for
an engine that sees the three star tables as ``fact_sales``, ``dim_customers``
and ``dim_products``. The test suite runs
them on DuckDB and compares with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what analysis ``name`` returns."""
    return resources.files("starlens.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL text, keyed by analysis name."""
    folder = resources.files("starlens.plans").joinpath("sql")
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
