"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<name>.sql`` beside the plan modules is one query over the staging tables registered
as views under their table names.  ``{other}`` inside a file splices in the query of
``other.sql`` as a subquery.  Extra folders given to ``reference_sql`` are searched first, so
a folder can override one building block (say, the rows of one release) of a larger query.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{([a-z][a-z_0-9]*)\}")


def _find(name: str, folders: list[Path]) -> Path:
    for folder in [*folders, _HERE]:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no reference SQL named {name}")


def reference_sql(name: str, *folders: Path) -> str:
    """The SQL of ``name`` with every placeholder expanded."""
    search = [Path(f) for f in folders]
    text = _find(name, search).read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1), *search), text).strip().rstrip(";")
