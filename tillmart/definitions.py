"""Reference SQL that defines the expected result of each query.

Each ``.sql`` file is named after a query and stored next to its implementation. It expresses the business rule
directly in DuckDB SQL over views of the input tables and is not optimized for scale. The tests validate the
Spark jobs against these definitions.

In a file, ``${name}`` expands to the contents of ``name.sql``. ``${name over lines}`` does the same, but reads
from the common table expression ``lines`` instead of all report lines.
"""

import re
from functools import cache
from pathlib import Path

PLACEHOLDER = re.compile(r"\$\{(\w+)(?: over (\w+))?\}")


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str, lines_cte: str | None = None) -> str:
    """Load ``name.sql`` and recursively expand its placeholders."""
    if name == "report_lines" and lines_cte:
        return f"FROM {lines_cte}"
    template = sql_files()[name].read_text(encoding="utf-8")
    return PLACEHOLDER.sub(
        lambda match: f"({load_sql_definition(match[1], match[2] or lines_cte)})",
        template,
    )
