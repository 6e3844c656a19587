"""Reference implementations of the jobs in plain DuckDB SQL, which the tests compare job output against.

Each file in `sql` is one statement over the input tables. A `-- uses: a, b` line declares the other
files that it depends on.
"""

import re
from importlib.resources import files

_SQL_DIR = files("trolleyline.plans") / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_sql_statement(name: str) -> str:
    """Return the named statement with its transitive dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
