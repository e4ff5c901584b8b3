"""What the ready-made queries return, stated in plain SQL for DuckDB. The tests compare the two.

Each file is named after its query and reads the shop's tables under their own names. ``$name`` in a
file stands for the shared subquery in ``parts/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def expand_subqueries(statement: str) -> str:
    """Put the shared subqueries into a statement."""

    def subquery(name: re.Match) -> str:
        return (
            "("
            + expand_subqueries((_FOLDER / "parts" / f"{name[1]}.sql").read_text())
            + ")"
        )

    return re.sub(r"\$([a-z_]+)", subquery, statement)


def load_statements(folder: Path = _FOLDER) -> dict[str, str]:
    """The complete statement of each query in a folder, by name."""
    return {
        path.stem: expand_subqueries(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }
