"""Reference SQL implementations of the queries, run in DuckDB against the same tables.

The statements live in each package's ``sql`` directory, favour clarity over speed, and provide the expected
results for the Spark tests. Within a statement, ``${name}`` is a placeholder for the statement of that name.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the statement it references."""
    template = Template(sql.strip())
    return template.safe_substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )


def load_statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references(SQL_FILES[name].read_text(encoding="utf-8"))
