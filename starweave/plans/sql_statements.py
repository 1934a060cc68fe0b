"""Plain SQL statements of what the jobs compute, one ``<job>.sql`` file per
job in the ``sql`` folder. They run on a single-process SQL engine over the
same tables (registered as views under their table names) and serve as an
independent statement of each job's result."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    folder = resources.files("starweave.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
