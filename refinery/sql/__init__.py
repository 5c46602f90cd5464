"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside this module computes the result of the job of the
same name over the landing tables registered as views under their table names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def shared_definitions() -> str:
    """The shared common table expressions (without the leading WITH)."""
    return ",\n".join(_read(f).strip().rstrip(",") for f in sorted(os.listdir(_HERE)) if f.startswith("_") and f.endswith(".sql"))


def with_shared(query: str) -> str:
    """A complete statement: the shared definitions followed by ``query``."""
    return f"WITH {shared_definitions()}\n{query}"


def reference_sql() -> dict[str, str]:
    """All reference queries by job name, each a complete statement.

    Files starting with '_' hold shared common table expressions (the Bronze,
    Silver and fact definitions); every query is prefixed with them.
    """
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql") and not f.startswith("_"):
            out[f[:-4]] = with_shared(_read(f))
    return out
