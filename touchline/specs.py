"""Reference SQL specs of each job's expected output, stored in the ``sql`` folder beside the job.

Specs are DuckDB queries written for clarity rather than scale. Tests compare each job's output with
its spec; the jobs never use them. A ``${name}`` placeholder references another spec by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a spec with this name exists."""
    return name in _SQL_FILES


def render_spec_sql(name: str) -> str:
    """Return the spec's SQL with placeholders recursively expanded into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_spec_sql(match[1])})", template
    )
