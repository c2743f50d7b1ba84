"""DuckDB SQL reference implementations of the jobs with their default options.

The statements favour readability over speed, and the tests compare job output against them. A statement
reads the raw tables by name; a ``-- uses:`` line lists the other statements it depends on.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, covering both jobs and shared steps."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
