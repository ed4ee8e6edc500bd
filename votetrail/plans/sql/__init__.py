"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the rows of the job of the same name over
tables registered as views under their table names.  The test suite runs
them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


# Placeholder for the shared statement of the raw-line rules (``judged_lines.sql``).
JUDGED_LINES = "/*judged_lines*/"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """Text of ``<name>.sql``, with the raw-line rules put in where a query uses them."""
    text = _text(name)
    if JUDGED_LINES in text:
        text = text.replace(JUDGED_LINES, _text("judged_lines").rstrip())
    return text


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
