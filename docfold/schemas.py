"""Declared schemas of the staging tables, the stored index and the documents built from them."""

from __future__ import annotations

from pyspark.sql import types as T

RELEASE = T.DecimalType(10, 2)
TEXT = T.StringType()
LONG = T.LongType()
TEXT_LIST = T.ArrayType(T.StringType(), containsNull=True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DATA_FILE = _struct(
    ("file_id", LONG), ("dl_file_id", TEXT), ("file_name", TEXT), ("file_size", LONG),
    ("package_id", TEXT),
)
FILE_PARTICIPANT = _struct(("file_id", LONG), ("participant_id", LONG))
#: As stored: ``tissue_source`` holds the UTF-8 bytes of the contributing site's name.
PARTICIPANT_RAW = _struct(
    ("participant_id", LONG), ("redcap_id", TEXT), ("sample_type", TEXT), ("tissue_type", TEXT),
    ("age_binned", TEXT), ("sex", TEXT), ("protocol", TEXT), ("tissue_source", T.BinaryType()),
)
#: After ingest: ``tissue_source`` decoded to text.
PARTICIPANT = _struct(*[(f.name, TEXT if f.name == "tissue_source" else f.dataType)
                        for f in PARTICIPANT_RAW.fields])
DOI_FILES = _struct(("file_id", LONG), ("doi_id", LONG))
DOI = _struct(("doi_id", LONG), ("doi", TEXT))
AR_FILE_INFO = _struct(
    ("file_id", LONG), ("metadata_type_id", LONG), ("release_version", RELEASE),
    ("release_sunset_version", RELEASE), ("loaded_at", T.TimestampType()),
)
METADATA_TYPE = _struct(
    ("metadata_type_id", LONG), ("access", TEXT), ("platform", TEXT),
    ("experimental_strategy", TEXT), ("data_category", TEXT), ("workflow_type", TEXT),
    ("data_format", TEXT), ("data_type", TEXT),
)

#: Table name -> schema as stored in the staging area.
STAGING_TABLES: dict[str, T.StructType] = {
    "data_file": DATA_FILE,
    "file_participant": FILE_PARTICIPANT,
    "participant": PARTICIPANT_RAW,
    "doi_files": DOI_FILES,
    "doi": DOI,
    "ar_file_info": AR_FILE_INFO,
    "metadata_type": METADATA_TYPE,
}

CASES = _struct(
    ("tissue_source", TEXT_LIST),
    ("samples", _struct(("participant_id", TEXT_LIST), ("tissue_type", TEXT_LIST),
                        ("sample_type", TEXT_LIST), ("protocol", TEXT_LIST))),
    ("demographics", _struct(("sex", TEXT_LIST), ("age", TEXT_LIST))),
)

#: Nested index document, fields in the order they are sent.
FILE_CASE_DOCUMENT = _struct(
    ("access", TEXT), ("platform", TEXT), ("experimental_strategy", TEXT),
    ("data_category", TEXT), ("workflow_type", TEXT), ("file_id", TEXT), ("file_name", TEXT),
    ("data_format", TEXT), ("file_size", LONG), ("data_type", TEXT), ("package_id", TEXT),
    ("dois", TEXT_LIST), ("cases", CASES),
)

#: The stored search index: the document key, the sent fields (``file_size`` kept as text, as
#: the old keyword mapping stored it) and a field that change sets never send.
FILE_CASES_INDEX = _struct(
    ("doc_id", TEXT),
    *[(f.name, TEXT if f.name == "file_size" else f.dataType) for f in FILE_CASE_DOCUMENT.fields],
    ("indexed_at", T.TimestampType()),
)

#: The 19 catalogue columns of a flat row, in output order.
FLAT_COLUMNS = [
    "dl_file_id", "redcap_id", "sample_type", "tissue_type", "age_binned", "sex", "doi",
    "access", "platform", "experimental_strategy", "data_category", "workflow_type",
    "data_format", "data_type", "file_name", "file_size", "protocol", "package_id",
    "tissue_source",
]

#: Total order of flat rows: a document's first row is the lowest by this key, NULLs first.
ROW_ORDER = ["file_id", "participant_id", "doi_id", "metadata_type_id", "release_version"]

#: Search document fields in output order.
SEARCH_SET_FIELDS = [
    "dois", "redcap_id", "sample_type", "tissue_type", "protocol", "sex", "age_binned",
    "tissue_source",
]
SEARCH_COLUMNS = [
    "access", "platform", "experimental_strategy", "data_category", "workflow_type", "file_id",
    "file_name", "data_format", "file_size", "data_type", "package_id", "dois", "redcap_id",
    "sample_type", "tissue_type", "protocol", "sex", "age_binned", "tissue_source",
    "release_version", "participant_id_sort", "file_name_sort", "platform_sort",
]
