"""Load the reference SQL queries that are stored next to the jobs and define their expected output.

The queries run in DuckDB against snapshot tables and are not designed to scale. Tests compare the
Spark jobs against them. ``{{name}}`` in a query includes the file ``name.sql``, and
``{{name(relation)}}`` includes it with ``$input`` replaced by the relation.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def load_sql(name: str) -> str:
    """Load the named SQL file and recursively expand its includes."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return _INCLUDE_PATTERN.sub(_expand_include, path.read_text(encoding="utf-8"))


def _expand_include(include: re.Match) -> str:
    name, relation = include.groups()
    sql = load_sql(name)
    return f"(\n{sql.replace('$input', relation) if relation else sql})"
