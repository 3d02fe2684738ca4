"""Reference implementations of the jobs in plain DuckDB SQL over the source tables, with default parameters.

The statements in `plans/sql` and `streaming/sql` favour clarity over scalability, for example by comparing
all pairs. They document the exact business rules, and the tests compare each job with its reference query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def plain_sql(name: str) -> str:
    """Return the named statement with its dependencies resolved."""
    return with_dependencies(statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = statements()[name]

    collect_dependencies(statement)
    ctes["result"] = statement
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
