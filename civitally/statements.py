"""Reference implementations of the jobs in plain DuckDB SQL, using the default ``Rules``.

The statements live in the ``sql`` directories next to the jobs. They favour obvious correctness over
performance, and the tests compare the jobs' output against them.
"""

import re
from pathlib import Path

SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Load and expand the named statement, which expects views named after the input tables."""
    return expand_subqueries(SQL_FILES[name].read_text(encoding="utf-8"))
