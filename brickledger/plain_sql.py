"""Reference SQL implementations of the queries, for verifying Spark's results with DuckDB.

Each package keeps its statements in a ``sql`` directory. They favour obvious correctness over
performance. A statement declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def inline_dependencies(sql: str) -> str:
    """Inline a query's dependencies as CTEs, so that it only needs the source tables."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, query: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency, _SQL_FILES[dependency].read_text(encoding="utf-8"))
        ctes.setdefault(name, query)

    add_cte("answer", sql)
    definitions = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM answer"


def load_statement(name: str) -> str:
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
