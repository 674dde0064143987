"""Load the equivalent DuckDB SQL stored alongside the queries.

Each file is a simple reference implementation, not optimized for scale, that the tests compare
with the Spark code. A `-- uses: a, b` line declares other files that it reads as relations.
The exported tables must be registered as views under their own names.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by the name of the relation it computes."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained statement for the relation `name`, with its dependencies as CTEs."""
    paths, sql_by_relation = find_sql_files(), {}

    def add_relation(relation: str) -> None:
        if relation not in sql_by_relation:
            sql = paths[relation].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_relation(dependency)
            sql_by_relation[relation] = sql

    add_relation(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in sql_by_relation.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
