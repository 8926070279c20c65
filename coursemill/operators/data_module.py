"""Rebuild the nested catalog from its flat tables and export it as the page's JavaScript module.

`data/courses.js` exports COURSES, the ordered array of all courses. It imports part files of bounded
size through as many levels of index modules as needed, so no file grows with the catalog.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.labels import format_template
from coursemill.functions.lists import array_or_empty
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import union_by_name
from coursemill.plans.ranking import number_rows
from coursemill.sources.file_tree import write_tree
from coursemill.sources.folders import make_folder, write_text
from coursemill.sources.in_place import replacing
from coursemill.sources.schemas import COURSE_DOCUMENT

# Maximum number of courses per part file, and of imports per index module.
ENTRIES_PER_MODULE = 500

_EMPTY_MODULE = "export default [];\n"
_COURSE_LINE_PATTERN = r"(?s)\A/\* (\d+) from (-?\d+) \*/ (.*),\z"


def _text_or_empty(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(""))


def _texts(*names: str) -> list[Column]:
    return [_text_or_empty(name).alias(name.rpartition(".")[2]) for name in names]


def _with_child_array(
    parents: DataFrame,
    children: DataFrame,
    child_key: list[str],
    entry: Column,
    name: str,
) -> DataFrame:
    """Add an array of child entries to each parent, ordered by the last column of `child_key`."""
    *parent_key, order_col = child_key
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(order_col, entry.alias("entry")))
    )["entry"]
    child_arrays = children.groupBy(*parent_key).agg(sorted_entries.alias(name))
    return parents.join(child_arrays, parent_key, "left").withColumn(
        name, array_or_empty(name)
    )


def build_page_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each `course_pos` with its JSON `document`, which contains no null values."""
    key = ASSIGNMENT_KEY
    groups = tables["run_groups"]
    assignments = tables["assignments"]
    command_key = [*key, "group_pos", "command_pos"]
    groups = _with_child_array(
        groups, tables["commands"], command_key, _text_or_empty("command"), "commands"
    )
    for children, order_col, entry, name in (
        (tables["assignment_tags"], "tag_pos", _text_or_empty("tag"), "tags"),
        (groups, "group_pos", F.struct(*_texts("label"), "commands"), "run"),
        (
            tables["attachments"],
            "file_pos",
            F.struct(*_texts("label", "path")),
            "files",
        ),
    ):
        assignments = _with_child_array(
            assignments, children, [*key, order_col], entry, name
        )
    preview_struct = F.struct(*_texts("preview.label", "preview.path"))
    preview = F.when(F.isnotnull("preview.path"), preview_struct)
    entry = F.struct(
        _text_or_empty("assignment_id").alias("id"),
        *_texts("title", "date", "summary"),
        *("tags", preview.alias("preview"), "run", "files"),
    )
    course = F.struct(
        *_texts("id", "code", "name", "summary", "accent"),
        F.transform(array_or_empty("tags"), _text_or_empty).alias("tags"),
        "assignments",
    )
    return _with_child_array(
        tables["courses"], assignments, key, entry, "assignments"
    ).select(
        "course_pos", F.to_json(course, {"ignoreNullFields": "true"}).alias("document")
    )


def _module_path(level: int, number: Column) -> Column:
    return format_template(
        f"{level}/{{}}/{{}}.js", F.floor(number / ENTRIES_PER_MODULE), number
    )


def _build_modules(level: int, entries: DataFrame) -> DataFrame:
    """Group numbered entries into modules, with `needs` as the imports and `item` as the exports."""
    lines = F.sort_array(F.collect_list(F.struct("number", "needs", "item")))
    imports, items = (F.array_join(lines[name], "") for name in ("needs", "item"))
    path = _module_path(level, F.floor(F.col("number") / ENTRIES_PER_MODULE))
    content = format_template("{}export default [\n{}];\n", imports, items).cast(
        "binary"
    )
    return entries.groupBy(path.alias("path")).agg(content.alias("content"))


def export_module(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the module under `root` from the six published tables, replacing any previous export.

    Returns the courses read back from the written part files.
    """
    spark = tables["courses"].sparkSession
    parts_dir = f"{root}/data/courses"
    number = F.col("number")
    documents = number_rows(build_page_documents(tables), ["course_pos"], "number")
    line = format_template(
        "/* {} from {} */ {},\n", number, F.col("course_pos"), F.col("document")
    )
    courses = documents.withColumn("number", number - 1)
    levels = [
        _build_modules(
            0, courses.select(number, F.lit("").alias("needs"), line.alias("item"))
        )
    ]
    n_modules = math.ceil(tables["courses"].count() / ENTRIES_PER_MODULE)
    while n_modules > 1:
        imports = (
            spark.range(n_modules)
            .toDF("number")
            .select(
                number,
                format_template(
                    'import m{} from "../../{}";\n',
                    number,
                    _module_path(len(levels) - 1, number),
                ),
                format_template("...m{},\n", number),
            )
        )
        levels.append(
            _build_modules(len(levels), imports.toDF("number", "needs", "item"))
        )
        n_modules = math.ceil(n_modules / ENTRIES_PER_MODULE)

    modules = union_by_name(*levels)
    root_module = (
        f'export {{ default as COURSES }} from "./courses/{len(levels) - 1}/0/0.js";\n'
    )
    with replacing(parts_dir, modules, _EMPTY_MODULE.encode()):
        write_tree(modules, parts_dir)
        write_text(
            spark,
            f"{parts_dir}.js",
            root_module if n_modules else "export const COURSES = [];\n",
        )
    return _read_exported_courses(spark, f"{parts_dir}/0")


def _read_exported_courses(spark: SparkSession, folder: str) -> DataFrame:
    make_folder(spark, folder)
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    index, position, document = (
        F.regexp_extract("value", _COURSE_LINE_PATTERN, n) for n in (1, 2, 3)
    )
    assignments = F.col("course.assignments")
    return (
        lines.filter(F.col("value").startswith("/*"))
        .withColumn("document", document)
        .withColumn(
            "course", F.from_json("document", COURSE_DOCUMENT, {"mode": "FAILFAST"})
        )
        .select(
            position.cast("bigint").alias("course_pos"),
            index.cast("bigint").alias("array_index"),
            "document",
            F.col("course.id").alias("course_id"),
            assignments["id"].alias("assignment_ids"),
            F.flatten(assignments["tags"]).alias("assignment_tags"),
            F.flatten(assignments["files"])["path"].alias("file_paths"),
            F.flatten(F.flatten(assignments["run"])["commands"]).alias("commands"),
        )
    )
