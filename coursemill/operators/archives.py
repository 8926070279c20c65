"""One self-contained ZIP archive per course, for download or for archiving.

`<group>/<course_pos>.zip` contains the course's catalog entry as `course.json` and, under `files/`,
every file that the course references directly, through a folder, or by a link from its pages.
Archives are written and verified as streams, so a task holds one file in memory at a time.
"""

import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coursemill.functions.labels import format_template
from coursemill.operators.files import course_files
from coursemill.plans.arrow_rows import Batches, to_record_batches, iter_rows
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.sources.file_tree import filter_storable_files
from coursemill.sources.folders import as_uri, materialize
from coursemill.sources.in_place import replacing
from coursemill.sources.stores import open_store

ARCHIVES_PER_FOLDER = 1000
ENTRY_NAME = "course.json"
FILES_FOLDER = "files/"

_PACKED_FILES_SCHEMA = pa.schema(
    {
        "course_pos": pa.int64(),
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)


def archive_courses(courses: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Write the archives, then read them back and return each archived file's size and digest.

    A course with no files yields one row with null file columns. Missing files, and files whose
    paths cannot be stored in a directory tree, are skipped. The archive of a deleted course is
    replaced with an empty one.
    """
    files = filter_storable_files(files)
    course_pos = F.col("course_pos")
    group = F.call_function("div", course_pos, F.lit(ARCHIVES_PER_FOLDER))
    archive_path = format_template("{}/{}.zip", group, course_pos)
    course_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).cast("binary")
    members = union_by_name(
        courses.select(course_pos, course_json.alias("content")),
        skew_safe_join(course_files(files, courses), files, "path", "inner"),
    )
    write_partition = partial(_write_archives, as_uri(courses.sparkSession, root))
    with replacing(root, courses.select(archive_path.alias("path")), _empty_archive()):
        return materialize(
            members.repartition(course_pos)
            .sortWithinPartitions(course_pos, "path")
            .withColumn("archive", archive_path)
            .mapInArrow(
                lambda batches: to_record_batches(
                    write_partition(batches), _PACKED_FILES_SCHEMA
                ),
                from_arrow_schema(_PACKED_FILES_SCHEMA),
            )
        )


def _empty_archive() -> bytes:
    ZipFile(buffer := io.BytesIO(), "w").close()
    return buffer.getvalue()


def _write_archives(uri: str, batches: Batches) -> Iterator[tuple]:
    store = open_store(uri)
    rows = iter_rows(batches, "course_pos", "archive", "path", "content")
    for (course_pos, archive_path), members in groupby(rows, itemgetter(0, 1)):
        with store.create(archive_path) as stream, ZipFile(stream, "w") as archive:
            for *_, path, content in members:
                # ZipInfo's fixed default timestamp keeps output byte-identical across task retries.
                member = ZipInfo(ENTRY_NAME if path is None else FILES_FOLDER + path)
                member.external_attr = 0o644 << 16
                archive.writestr(member, content, ZIP_DEFLATED)
        with store.open(archive_path) as stream, ZipFile(stream) as archive:
            _, *file_members = archive.infolist()
            for member in file_members:
                path, content = member.filename.removeprefix(
                    FILES_FOLDER
                ), archive.read(member)
                yield course_pos, path, len(content), hashlib.sha256(
                    content
                ).hexdigest()
            if not file_members:
                yield course_pos, None, None, None
