"""Reference SQL that defines the expected result of each query.

The statements are written for DuckDB, over views named after the input tables. They favour clarity
over speed and share no code with the Spark jobs, which are tested against them. Within a
statement, a ``${name}`` placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path


def list_statement_names(*extra_dirs: Path) -> set[str]:
    """Return the names of the built-in statements and any in ``extra_dirs``."""
    return set(_find_sql_files(extra_dirs))


def statement(name: str, *extra_dirs: Path) -> str:
    """Load a statement's SQL, recursively expanding its placeholders."""
    template = _find_sql_files(extra_dirs)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({statement(match[1], *extra_dirs)})", template
    )


def _find_sql_files(extra_dirs: tuple[Path, ...]) -> dict[str, Path]:
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}
