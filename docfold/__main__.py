"""Run one job over a catalogue folder and write its result as Parquet.

    python -m docfold <job> <catalogue folder> <output path> [name=value ...]

``name=value`` pairs are passed to the job as keyword arguments (for example
``release=8.00`` or ``file_id=<public id>``).  Run without arguments to list the jobs.
"""

from __future__ import annotations

import inspect
import sys

from docfold import jobs
from docfold.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "catalog_dir"]}


def main(argv: list[str]) -> int:
    table = available_jobs()
    if len(argv) < 3 or argv[0] not in table:
        print(__doc__)
        print("jobs:", ", ".join(sorted(table)))
        return 2
    name, catalogue, output, *pairs = argv
    kwargs = dict(pair.split("=", 1) for pair in pairs)
    spark = build_session(f"docfold-{name}")
    table[name](spark, catalogue, **kwargs).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
