"""Reference SQL of the queries that plain SQL can state, one ``<query>.sql`` file each.

Each file is DuckDB SQL over the extracts registered as views under their own
names.  They state independently what a query returns, and the tests compare the
Spark jobs with them.  A file whose first line is ``-- with: _<fragment>`` starts
with the common table expressions of ``_<fragment>.sql`` (for example the
recursive replay of case commands that the lifecycle queries share).
"""

from __future__ import annotations

from importlib import resources

INCLUDE = "-- with: "


def reference_sql() -> dict[str, str]:
    """Query name to its complete reference SQL."""
    folder = resources.files(__name__)
    texts = {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
    return {name: _expand(texts[name], texts) for name in texts if not name.startswith("_")}


def _includes(text: str) -> tuple[list[str], str]:
    """Fragments named on the first line (comma-separated) and the rest of the text."""
    first, _, rest = text.partition("\n")
    if not first.startswith(INCLUDE):
        return [], text
    return [n.strip() for n in first[len(INCLUDE):].split(",")], rest


def _ctes(name: str, texts: dict[str, str]) -> dict[str, str]:
    """A fragment as a bare list of common table expressions by name, after the fragments it needs, each once."""
    names, body = _includes(texts[name])
    lines = body.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines).lstrip()
    for lead in ("WITH RECURSIVE ", "WITH ", ","):
        if body.startswith(lead):
            body = body[len(lead):].lstrip()
            break
    return {k: v for n in names for k, v in _ctes(n, texts).items()} | {name: body.rstrip()}


def _expand(text: str, texts: dict[str, str]) -> str:
    """A query with the common table expressions of its fragments in front."""
    names, rest = _includes(text)
    if not names:
        return text
    parts = {k: v for n in names for k, v in _ctes(n, texts).items()}
    return "WITH RECURSIVE " + ",\n".join(parts.values()) + "\n" + rest
