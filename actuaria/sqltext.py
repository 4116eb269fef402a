"""Plain-SQL statements of what some queries return.

Each ``<name>.sql`` file sits beside the module that computes ``name`` and
states the same result in portable SQL over the tables ``claims``,
``claims_raw`` and ``crosswalk``.  They serve as independent checks of the
DataFrame code.  ``{n}`` and ``{seed}`` are filled in by ``sql_text``.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_text(name: str, **params) -> str:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    text = hits[0].read_text()
    for k, v in params.items():
        text = text.replace("{" + k + "}", str(v))
    return text


def sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
