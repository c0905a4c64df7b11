"""Reference SQL for DuckDB: what each query returns, stated independently.

Each ``<query>.sql`` file is one SELECT over views named like the input
tables (``web_log``, ``request_log``, ``finished_requests``).  The files may
use ``{typed_web_log}`` and ``{typed_request_log}``, subqueries that apply
the typing rules in DuckDB's own dialect; :func:`sql` substitutes them.
Tests run these statements in DuckDB and compare the rows with the Spark
jobs.
"""

from __future__ import annotations

from importlib import resources

_PARTS = ("typed_web_log", "typed_request_log")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have reference SQL."""
    files = resources.files(__name__).iterdir()
    found = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return [n for n in found if not n.startswith("_")]


def sql(name: str) -> str:
    """The reference statement of one query, ready for DuckDB."""
    return filled(_read(name))


def filled(text: str) -> str:
    """A statement with the typed logs put in for their placeholders."""
    for part in _PARTS:
        text = text.replace("{" + part + "}", "(" + _read("_" + part).strip() + ")")
    return text.strip()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
