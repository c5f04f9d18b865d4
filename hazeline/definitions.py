"""Load the reference SQL definitions of the queries from each package's ``sql`` directory.

The definitions specify expected results and are not optimized for scale. They use the DuckDB dialect in UTC, and
the tests compare the Spark jobs against them. A ``${name}`` placeholder inlines another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_SQL_FILES)


def definition(name: str) -> str:
    """Return the SQL for ``name`` with all placeholders expanded recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: f"(\n{definition(match[1])})", sql)
