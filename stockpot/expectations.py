"""DuckDB reference queries that define the expected output of the library's jobs, independently of Spark.

Each is stored next to its job as `NAME.sql`. A `-- uses: a, b` directive exposes those queries to it as tables.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    """Return the path of every SQL file in the library and `extra_dirs`, keyed by statement name."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def load_expected_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Load the named statement with its dependencies inlined as CTEs. Source tables are referenced by name."""
    statement = find_statement_files(extra_dirs)[name].read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_DIRECTIVE.findall(statement) for dep in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{dep} AS (\n{load_expected_sql(dep, extra_dirs)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
