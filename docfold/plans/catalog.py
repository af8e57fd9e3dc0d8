"""The flat catalogue: one row per active file, participant link, DOI link and release row.

Join order: active release rows meet their metadata type and file first (the most selective
step), then the participant links (the largest table) and the DOI links.  Every join after the
metadata one is on ``file_id``, so the file-keyed tables are hash partitioned once and the
intermediate results are never reshuffled.  Only ids and file columns travel: metadata types and
participants, far fewer than their links, are joined after the links are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold import schemas
from docfold.operators.filters import filter_active, filter_file, filter_release
from docfold.operators.joins import join_dois, join_metadata, join_participants
from docfold.sources.staging import Staging, by_file

_FILE_COLUMNS = ["file_id", "dl_file_id", "file_name", "file_size", "package_id"]


def scope(t: Staging, file_id: object = None, release: object = None) -> Staging:
    """The catalogue with only the files of one public id or release in its file-keyed tables.

    Links are narrowed before they are joined or aggregated, so a small scope stays small work.
    """
    if file_id is not None:
        wanted = filter_file(t.file, file_id).select("file_id")
    elif release is not None:
        wanted = filter_release(filter_active(t.ar_file_info), release).select("file_id")
    else:
        return t
    return t.with_tables(**{name: getattr(t, name).join(wanted, "file_id", "left_semi")
                            for name in ("file", "file_participant", "doi_files", "ar_file_info")})


def scoped_files(t: Staging, file_id: object = None) -> DataFrame:
    files = t.file.select(*_FILE_COLUMNS)
    if file_id is not None:
        files = filter_file(files, file_id)
    return by_file(files)


def scoped_release_rows(t: Staging, release: object = None) -> DataFrame:
    """Unretired release rows with their metadata type, optionally of one release only."""
    rows = filter_active(t.ar_file_info).select("file_id", "metadata_type_id", "release_version")
    if release is not None:
        rows = filter_release(rows, release)
    return join_metadata(by_file(rows), t.metadata_type)


def participant_links(t: Staging) -> DataFrame:
    links = t.file_participant.select("file_id", "participant_id")
    return join_participants(by_file(links), t.participant)


def flat_rows(t: Staging, file_id: object = None, release: object = None) -> DataFrame:
    """Flat rows with the ordering columns (file_id, participant_id, doi_id, metadata_type_id).

    With a file id the release is ignored, as an upsert for one file covers all its releases.
    """
    if file_id is not None:
        release = None
    t = scope(t, file_id, release)
    files = scoped_files(t, file_id)
    rows = files.join(scoped_release_rows(t, release), "file_id")
    rows = rows.join(participant_links(t), "file_id")
    dois = join_dois(by_file(t.doi_files.select("file_id", "doi_id")), t.doi)
    return rows.join(dois, "file_id", "left")


def project_flat(rows: DataFrame, with_release: bool = True) -> DataFrame:
    """The 19 catalogue columns of flat rows, plus ``release_version`` if asked for."""
    return rows.select(*schemas.FLAT_COLUMNS, *(["release_version"] if with_release else []))


def row_order() -> list:
    """Catalogue row order: file, participant, DOI, metadata type, release; NULLs first."""
    return [F.col(c).asc_nulls_first() for c in schemas.ROW_ORDER]


def flat_catalog(t: Staging, file_id: object = None, release: object = None) -> DataFrame:
    """The 19 catalogue columns plus each row's release_version; a bag, repeats kept."""
    return project_flat(flat_rows(t, file_id, release))


def catalog_release_rows(t: Staging, release: object = None) -> DataFrame:
    """The file-and-release-row part of the flat rows, without the participant and DOI fan-out.

    A file yields flat rows only if at least one of its links reaches an existing participant;
    DOI links never remove a file, since that join is outer.
    """
    linked = participant_links(t).select("file_id")
    files = scoped_files(t).join(linked, "file_id", "left_semi")
    return files.join(scoped_release_rows(t, release), "file_id")
