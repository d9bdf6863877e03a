"""DuckDB statements that state what some named reports return.

Each ``<name>.sql`` reads the raw tables as views named ``cardholders``,
``card_transactions`` and ``transaction_messages`` and returns the same rows
as the report of that name, so tests can compare the Spark result with an
independent engine.  ``{name}`` in a statement stands for the statement of that
name, in brackets.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``, with the statements it builds on filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda other: f"({statement(other[1])})", text)


def names() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
