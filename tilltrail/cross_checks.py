"""Load the DuckDB reference queries used to cross-check each Spark query.

They are stored in the ``sql`` directory of the query's package. A ``{{name}}`` placeholder expands to the contents
of ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _FILES


def load_sql(name: str) -> str:
    """Return the SQL with placeholders expanded. It expects views named after the input tables."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match.group(1))})", template
    )
