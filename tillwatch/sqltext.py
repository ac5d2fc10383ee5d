"""Loader for the ``sql/`` files, which hold reference implementations of queries in DuckDB SQL.

The statements are written for clarity rather than for scale, and the tests compare the Spark
jobs against them. A file can reference another by using ``$name`` in place of a table name.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate, sampling and ML queries do not."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, prepending its dependencies as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in cte_bodies:
            (sql_file,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
            template = Template(sql_file.read_text(encoding="utf-8"))
            cte_bodies[cte_name] = template.substitute(
                {dep: add_cte(dep) for dep in template.get_identifiers()}
            )
        return cte_name

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
