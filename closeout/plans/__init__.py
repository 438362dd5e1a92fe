"""Jobs of the close, each a function of (spark, root) returning a DataFrame.

Some jobs have a DuckDB statement of their expected result next to their code
(`<name>.sql`), used to test them. A line `-- @<steps>` in a statement stands for the
shared steps in `<steps>.sql`; `expected_sql(name)` returns the statement with them
included.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- @(\w+)$", re.MULTILINE)


def expected_sql(name: str) -> str:
    """The DuckDB statement of what job `name` returns."""
    here = resources.files(__package__)
    text = here.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: here.joinpath(f"{m.group(1)}.sql").read_text(encoding="utf-8").rstrip(), text)


def expected_sql_names() -> list[str]:
    here = resources.files(__package__)
    return sorted(p.name[:-4] for p in here.iterdir()
                  if p.name.endswith(".sql") and not p.name.endswith("_ctes.sql"))
