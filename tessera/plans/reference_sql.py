"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file in this folder computes the result of the query
of the same name in :mod:`tessera.plans.queries`, over the source tables
registered as views under their table names. The tests compare the Spark
queries with these statements.

A statement may build on another one: a first line
``-- uses: name, name`` makes each named statement available as a table of
that name (it is prepended as a common table expression).
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


def _texts() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def _compose(name: str, texts: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL {name!r} uses itself")
    text = texts[name]
    m = _USES.search(text)
    if not m:
        return text
    parts = []
    for dep in (d.strip() for d in m.group(1).split(",")):
        parts.append(f"{dep} AS (\n{_compose(dep, texts, seen + (name,))}\n)")
    lines = _USES.sub("", text).strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + body[len("WITH "):]
    return "WITH " + ",\n".join(parts) + "\n" + body


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every statement in this package."""
    texts = _texts()
    return {name: _compose(name, texts) for name in sorted(texts)}
