"""Reference implementations of the reports in plain DuckDB SQL over the input tables.

The queries implement the report definitions directly, without the scaling optimizations of the
Spark plans, so they serve as an independent check. The tests compare the two.

Each ``.sql`` file defines a relation with the same name. A ``-- uses: a, b`` directive declares its
dependencies; helper relations live in ``parts``. A ``-- swaps: a for b`` directive replaces ``a``
with ``b``, to run a query against different input.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def names() -> list[str]:
    """Return the sorted names of the reports that have a reference query."""
    return sorted(_list_sql_files(files(__name__)))


def build_report_sql(name: str) -> str:
    """Build a self-contained query for the named report, with its dependencies as CTEs."""
    sql_files = _list_sql_files(files(__name__)) | _list_sql_files(
        files(__name__) / "parts"
    )
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = sql_files[relation].read_text(encoding="utf-8")
        for original, replacement in re.findall(
            r"^-- swaps: (\w+) for (\w+)$", sql, re.MULTILINE
        ):
            sql_files[original] = sql_files[replacement]
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _list_sql_files(folder: Traversable) -> dict[str, Traversable]:
    return {
        f.name.removesuffix(".sql"): f
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
