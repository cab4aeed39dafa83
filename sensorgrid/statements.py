"""Reference SQL implementations of the jobs, used to verify their results on small datasets with DuckDB.

The statements are stored in each package's ``sql`` directory and are written for clarity rather than scale. A
``-- uses: a, b`` line declares dependencies on other statements, which can then be queried as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load a SQL statement by name, including all of its dependencies."""
    return prepend_ctes(_read_sql(name))


def prepend_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for line in re.findall(r"^\s*-- uses: (.+)$", query, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql(name))
                    ctes[name] = _read_sql(name)

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)"


def _read_sql(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"No SQL statement is named {name}")
