"""Explicit schemas for the site's tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FILE_REFERENCE = _struct_type(label=_STRING, path=_STRING)

RUN_GROUP = _struct_type(label=_STRING, commands=_STRING_ARRAY)

ASSIGNMENT = _struct_type(
    id=_STRING,
    title=_STRING,
    date=_STRING,
    summary=_STRING,
    tags=_STRING_ARRAY,
    preview=FILE_REFERENCE,
    run=ArrayType(RUN_GROUP),
    files=ArrayType(FILE_REFERENCE),
)

COURSE_DOCUMENT = _struct_type(
    id=_STRING,
    code=_STRING,
    name=_STRING,
    summary=_STRING,
    accent=_STRING,
    tags=_STRING_ARRAY,
    assignments=ArrayType(ASSIGNMENT),
)

COURSES = StructType([StructField("course_pos", _LONG), *COURSE_DOCUMENT.fields])

COURSE_EDITS = _struct_type(
    edit_id=_LONG, committed_at=_TIMESTAMP, course_pos=_LONG, op=_STRING, body=_STRING
)

SITE_FILES = _struct_type(path=_STRING, content=BinaryType())

MENU_REQUESTS = _struct_type(
    request_id=_LONG, course_id=_STRING, term=_STRING, assignment_id=_STRING
)

INTERACTIONS = _struct_type(
    event_id=_LONG,
    session_id=_LONG,
    ts=_TIMESTAMP,
    received_at=_TIMESTAMP,
    kind=_STRING,
    arg=_STRING,
)

NUMBER_PAIRS = _struct_type(pair_id=_LONG, mode=_STRING, x_raw=_STRING, y_raw=_STRING)

TABLES = {
    "courses": COURSES,
    "course_edits": COURSE_EDITS,
    "site_files": SITE_FILES,
    "menu_requests": MENU_REQUESTS,
    "interactions": INTERACTIONS,
    "number_pairs": NUMBER_PAIRS,
}
