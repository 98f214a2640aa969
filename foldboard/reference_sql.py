"""DuckDB reference SQL for the queries it can state exactly.

Each query's SQL lives in a ``sql/`` folder beside the module that computes it,
in a file named after the query. Shared pieces are written once and spliced in
through ``{name}`` placeholders: ``{prepared}`` (prepared fold results),
``{metadata}`` (task metadata) and a few derived tables. Tests run these over
the same Parquet tables and compare them with the Spark results.
"""

from __future__ import annotations

import os
import re

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("operators/sql", "plans/sql", "sources/sql", "streaming/sql")
# Pieces that are spliced into other SQL but are not queries themselves.
_HELPERS = {"task_facts", "prepared_per_framework"}
_ALIASES = {"prepared": "prepare_results", "metadata": "build_task_metadata"}


def _raw() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        path = os.path.join(_ROOT, folder)
        for name in sorted(os.listdir(path)):
            if name.endswith(".sql"):
                with open(os.path.join(path, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out


def _resolve(text: str, pieces: dict[str, str], depth: int = 0) -> str:
    if depth > 8:
        raise ValueError("placeholder nesting too deep")

    def repl(m: re.Match) -> str:
        key = _ALIASES.get(m.group(1), m.group(1))
        if key not in pieces:
            return m.group(0)
        return _resolve(_strip(pieces[key]), pieces, depth + 1)

    return re.sub(r"\{([a-z_]+)\}", repl, text)


def _strip(sql: str) -> str:
    """Drop comment lines so a piece can be nested inside parentheses."""
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def all_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL with every placeholder resolved."""
    pieces = _raw()
    return {name: _resolve(text, pieces) for name, text in pieces.items() if name not in _HELPERS}
