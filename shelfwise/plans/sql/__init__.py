"""Reference SQL of the report queries, for testing them.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect, over the
stored tables registered as views under their names) what one query
returns. Shared definitions live in ``_<name>.sql`` files holding one or
more ``name AS (...)`` common table expressions; a file lists the ones it
uses in a first-line comment ``-- needs: a, b``. ``load_sql`` resolves those
into one ``WITH`` statement.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(__file__)
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _resolve(name: str, seen: list[str]) -> None:
    for dep in _needs(_read(f"_{name}")):
        _resolve(dep, seen)
    if name not in seen:
        seen.append(name)


def load_sql(query: str) -> str:
    """The complete SQL of ``query`` with its shared definitions inlined."""
    body = _read(query)
    order: list[str] = []
    for dep in _needs(body):
        _resolve(dep, order)
    body = _NEEDS.sub("", body).strip()
    if not order:
        return body
    ctes = ",\n".join(_NEEDS.sub("", _read(f"_{n}")).strip() for n in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))
