"""Plain SQL statements of what the panel queries compute, over the raw tables.

Each ``<query>.sql`` file states one query's result in standard SQL with the
raw tables as views; shared build steps live in ``panel_base.sql`` and are
pulled in by an ``--@include panel_base`` line. Doubles are rounded to six
decimals in the final SELECT. They serve as independent checks of the
DataFrame jobs.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "--@include "


def load(name: str) -> str:
    """The complete SQL statement of ``name``, with includes expanded."""
    return expand(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def expand(text: str) -> str:
    """``text`` with every ``--@include <name>`` line replaced by that statement."""
    out = []
    for line in text.splitlines():
        if line.startswith(_INCLUDE):
            out.append(load(line[len(_INCLUDE):].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.endswith("_base.sql")
    )
