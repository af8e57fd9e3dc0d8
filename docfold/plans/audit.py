"""The audit dump: flat catalogue rows set beside per-release file counts by position.

Row i of the flat rows (in catalogue order) is paired with row i of the counts (in release
order, NULL first); the shorter side is padded with NULLs.  Positions are computed without a
single-task window (see ``operators.numbering``).

Rows are sorted, numbered and stored with the ids of their participant, DOI and metadata type only.
What is known about those is joined to rows that stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold import schemas
from docfold.operators.aggregates import release_file_count, release_file_counts
from docfold.operators.numbering import with_position, zip_by_position
from docfold.plans.catalog import flat_rows, row_order
from docfold.sources.staging import Staging

AUDIT_COLUMNS = ["position", *schemas.FLAT_COLUMNS, "release_version", "file_count"]


#: The tables that rows name by id.
_DESCRIBED = {"participant": "participant_id", "doi": "doi_id", "metadata_type": "metadata_type_id"}


def _numbered_copies(t: Staging) -> dict[str, DataFrame]:
    """The described tables with ``<id>_copy``, which tells rows with the same id apart."""
    found = {}
    for name, key in _DESCRIBED.items():
        table = getattr(t, name)
        same_id = Window.partitionBy(key).orderBy(*[c for c in table.columns if c != key])
        found[name] = table.withColumn(f"{key}_copy", F.row_number().over(same_id))
    return found


def audit_entries(t: Staging, file_id: object = None, release: object = None) -> DataFrame:
    """The dump with ids in place of what ``describe`` adds, stored in the shared checkpoint folder."""
    ids = {name: table.select(_DESCRIBED[name], f"{_DESCRIBED[name]}_copy")
           for name, table in _numbered_copies(t).items()}
    rows = with_position(flat_rows(t.with_tables(**ids), file_id=file_id, release=release), row_order())
    if release is not None and file_id is None:
        counts = release_file_count(t.file, t.ar_file_info, release)
    else:
        counts = release_file_counts(t.file, t.ar_file_info)
    counts = with_position(counts, [F.col("release_version").asc_nulls_first()])
    return zip_by_position(rows.drop("file_id", "release_version"), counts)


def describe(entries: DataFrame, t: Staging, in_place: bool = False) -> DataFrame:
    """The dump of some entries; with ``in_place`` every row stays in its partition.

    For that each task gets the participants, DOIs and metadata types, which are far fewer than the rows.
    """
    for name, table in _numbered_copies(t).items():
        key = _DESCRIBED[name]
        entries = entries.join(F.broadcast(table) if in_place else table, [key, f"{key}_copy"], "left")
    return entries.select(*AUDIT_COLUMNS)


def audit_dump(t: Staging, file_id: object = None, release: object = None) -> DataFrame:
    """The dump for everything, one public file id (counts not narrowed) or one release."""
    return describe(audit_entries(t, file_id, release), t)
