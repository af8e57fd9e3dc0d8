"""A hand-built eleven-file catalogue covering the folding and change-set edge cases.

The rows are made up for the tests.  ``P`` is a 37-character prefix shaped like the UUID and
separator that real file names start with.
"""

from decimal import Decimal

from docfold import schemas
from docfold.sources.staging import Staging

P = "00000000-0000-0000-0000-000000000000_"


def d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def golden(spark) -> Staging:
    file = [
        (1, "A", P + "a.tif", 100, "p1"),       # one row, no DOI
        (2, "B", P + "b.tif", 200, "p1"),       # two participants x two DOIs
        (3, "C", "short.txt", 0, None),         # one good and one dangling DOI link
        (4, "D", P + "d_old.tif", 400, "p2"),   # retired, but its id is shared
        (5, "D", P + "d_new.tif", 500, "p2"),
        (6, "E", P + "e.tif", 600, "p3"),       # two rows retired at the latest release
        (7, "F", P + "f.tif", 700, "p3"),       # retired earlier
        (8, "G", P + "g.tif", 800, "p3"),       # both active and retired
        (9, "H", P + "h.tif", 900, "p3"),       # no participant
        (10, "I", P + "i.tif", 1000, "p4"),     # retired at a fractional release
        (11, "J", P + "j.tif", 1100, "p4"),     # two active release rows
    ]
    participant = [
        (1, "10-1", "biopsy", "healthy", "30-39", "Female", "proto1", b"siteX"),
        (2, "20-2", "biopsy", "", "50-59", None, "proto2", b"siteY"),
    ]
    file_participant = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 1), (5, 1), (6, 1), (7, 1), (8, 1),
                        (10, 1), (11, 1)]
    doi = [(1, "10.0/x"), (2, "10.0/y")]
    doi_files = [(2, 1), (2, 2), (3, 1), (3, 99)]
    metadata_type = [
        (1, "open", "scope", "imaging", "cat1", "wf1", "tif", "image"),
        (2, "controlled", None, "rnaseq", "cat2", None, "csv", "matrix"),
    ]
    loaded = None
    ar = [(1, 1, d(1), None), (2, 1, d(3), None), (3, 2, d(2), None), (4, 1, d(1), d(3)),
          (5, 1, d(3), None), (6, 1, d(1), d(3)), (6, 2, d(1), d(3)), (7, 1, d(1), d(2)),
          (8, 1, d(1), d(3)), (8, 1, d(3), None), (9, 1, d(2), None), (10, 1, d(1), d(2.5)),
          (11, 1, d(1), None), (11, 2, d(3), None)]
    ar = [row + (loaded,) for row in ar]
    frames = {
        "data_file": spark.createDataFrame(file, schemas.DATA_FILE),
        "file_participant": spark.createDataFrame(file_participant, schemas.FILE_PARTICIPANT),
        "participant": spark.createDataFrame(participant, schemas.PARTICIPANT_RAW),
        "doi_files": spark.createDataFrame(doi_files, schemas.DOI_FILES),
        "doi": spark.createDataFrame(doi, schemas.DOI),
        "ar_file_info": spark.createDataFrame(ar, schemas.AR_FILE_INFO),
        "metadata_type": spark.createDataFrame(metadata_type, schemas.METADATA_TYPE),
    }
    return Staging.from_frames(frames)
