"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is a standalone query over the stored tables
registered as views under their names.  A line ``-- @include <fragment>``
pulls in a shared common-table-expression from ``_<fragment>.sql``; the
fragments hold definitions several queries build on (scored readings).
The test-suite runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- @include (\w+)\s*$", re.M)


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def reference_sql(name: str) -> str:
    """The DuckDB SQL of query ``name`` with its fragments expanded."""
    return _expand(_read(f"{name}.sql"))


def _expand(text: str) -> str:
    """Replace include lines by their fragments, recursively."""
    return _INCLUDE.sub(lambda m: _expand(_read(f"_{m.group(1)}.sql")).rstrip(), text)


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
