"""Equivalent DuckDB SQL for each job, used in tests and for manual verification of results.

A job's query is stored in ``<function name>.sql`` next to its module and reads each input from a view of the
same name. ``${name}`` expands to the common table expressions in ``shared_sql/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's SQL query, or None if its result depends on model training, sketches or row placement."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        path.read_text().strip(),
    )
