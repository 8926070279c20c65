"""Render the catalog as static HTML pages that need no JavaScript or server-side logic.

An exported site contains:

- `catalog/<group>/<n>.html`: paginated course cards
- `courses/<group>/<course_pos>/index.html`: a course's header and menu
- `courses/<group>/<course_pos>/<assignment_pos>.html`: an assignment's detail panel
- `files/<path>`: the stored files, only if they are not hosted elsewhere

All catalog text is escaped. Pages are sharded into groups to limit directory size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import labels, paths
from coursemill.functions.colors import DEFAULT_ACCENT_RGB
from coursemill.functions.lists import array_or_empty
from coursemill.functions.markup import escape_attribute
from coursemill.operators import flatten
from coursemill.operators.courses import (
    assignment_count,
    catalog_totals,
    course_accents,
)
from coursemill.operators.details import run_label, with_loaded_preview
from coursemill.plans.joins import union_by_name
from coursemill.plans.ranking import number_rows
from coursemill.sources.file_tree import filter_storable_files, write_tree
from coursemill.sources.folders import write_text
from coursemill.sources.in_place import replacing

CARDS_PER_PAGE = 100
GROUP_SIZE = 1000

FRONT_PAGE = "catalog/0/0.html"

_STYLESHEET = """\
body { max-width: 56rem; margin: 2rem auto; padding: 0 1rem; font-family: system-ui, sans-serif; }
h1 { border-bottom: 4px solid rgb(var(--accent-rgb)); }
li { margin: .5rem 0; }
mark { margin-right: .4rem; padding: 0 .4rem; background: rgba(var(--accent-rgb), .25); }
pre, iframe { box-sizing: border-box; width: 100%; overflow: auto; border: 1px solid #ccc; }
iframe { height: 32rem; }
"""
_PAGE_TEMPLATE = (
    '<!doctype html>\n<html lang="ko" style="--accent-rgb: {}"><head><meta charset="utf-8">'
    '<title>{}</title><link rel="stylesheet" href="{}style.css"></head>\n<body>{}</body></html>\n'
)
_REDIRECT_TEMPLATE = (
    '<!doctype html>\n<meta http-equiv="refresh" content="0; url={}">\n'
)
_DELETED_PAGE_HTML = '<!doctype html>\n<meta charset="utf-8"><meta name="robots" content="noindex">삭제된 페이지\n'


def _render_html(template: str, *values: Column | str) -> Column:
    """Fill the template with HTML-escaped column values, treating null as an empty string."""
    escaped = (escape_attribute(F.concat_ws("", value)) for value in values)
    return labels.format_template(template, *escaped)


def _render_items(items: Column | str, render: Callable[..., Column]) -> Column:
    return F.array_join(F.transform(array_or_empty(items), render), "\n")


def _render_list_or_placeholder(items_html: Column, placeholder: str) -> Column:
    list_html = labels.format_template("<ul>{}</ul>", items_html)
    return F.when(items_html != "", list_html).otherwise(f"<p>{placeholder}</p>")


def _render_tags() -> Column:
    return labels.format_template(
        "<p>{}</p>",
        _render_items("tags", lambda tag: _render_html("<mark>{}</mark>", tag)),
    )


def _group_index(number: Column) -> Column:
    return F.call_function("div", number, F.lit(GROUP_SIZE))


def _catalog_path(page: Column) -> Column:
    return labels.format_template("catalog/{}/{}.html", _group_index(page), page)


def _course_path(name: Column) -> Column:
    position = F.col("course_pos")
    return labels.format_template(
        "courses/{}/{}/{}.html", _group_index(position), position, name
    )


def _page_columns(
    kind: str, path: Column, depth: int, title: Column, rgb: Column, *body: Column
) -> list[Column]:
    """Build the `path`, `kind` and `content` of a page `depth` directories below the root."""
    document = labels.format_template(
        _PAGE_TEMPLATE,
        rgb,
        _render_html("{}", title),
        F.lit("../" * depth),
        F.concat_ws("\n", *body),
    )
    return [
        path.alias("path"),
        F.lit(kind).alias("kind"),
        document.cast("binary").alias("content"),
    ]


def _render_catalog_pages(courses: DataFrame) -> DataFrame:
    totals = catalog_totals(courses).first()
    card = _render_html(
        '<li><a href="../../{}">{} {}</a> <small>{}</small><br>{}</li>',
        _course_path(F.lit("index")),
        "code",
        "name",
        labels.format_template(labels.CARD_COUNT_TEMPLATE, assignment_count()),
        "summary",
    )
    cards = number_rows(
        courses.select("course_pos", card.alias("card")), ["course_pos"], "number"
    )
    # Add a placeholder card so that an empty catalog still produces a front page.
    cards = union_by_name(cards, courses.sparkSession.range(1, 2, 1, 1).toDF("number"))
    page = F.col("page")
    has_next_page = (page + 1) * CARDS_PER_PAGE < totals.n_courses
    heading = F.lit(f"{totals.courses_label} · {totals.assignments_label}")
    return (
        cards.groupBy(F.floor((F.col("number") - 1) / CARDS_PER_PAGE).alias("page"))
        .agg(F.sort_array(F.collect_list(F.struct("number", "card"))).alias("cards"))
        .select(
            _page_columns(
                "catalog",
                _catalog_path(page),
                2,
                heading,
                F.lit(DEFAULT_ACCENT_RGB),
                _render_html("<h1>{}</h1>", heading),
                _render_list_or_placeholder(
                    F.array_join("cards.card", "\n"), "과목 없음"
                ),
                F.when(
                    page > 0,
                    _render_html(
                        '<a href="../../{}">이전</a>', _catalog_path(page - 1)
                    ),
                ),
                F.when(
                    has_next_page,
                    _render_html(
                        '<a href="../../{}">다음</a>', _catalog_path(page + 1)
                    ),
                ),
            )
        )
    )


def _render_course_pages(themed_courses: DataFrame) -> DataFrame:
    def render_menu_entry(entry: Column, position: Column) -> Column:
        template = '<li><a href="{}.html">{}. {}</a><br>{}</li>'
        return _render_html(
            template, position, position + 1, entry["title"], entry["summary"]
        )

    return themed_courses.select(
        "course_pos",
        *_page_columns(
            "course",
            _course_path(F.lit("index")),
            3,
            F.col("name"),
            F.col("rgb"),
            F.lit(f'<nav><a href="../../../{FRONT_PAGE}">전체 과목</a></nav>'),
            _render_html(
                "<p>{}</p>",
                labels.format_template(labels.COURSE_CODE_TEMPLATE, F.col("code")),
            ),
            _render_html("<h1>{}</h1><p>{}</p>", "name", "summary"),
            _render_tags(),
            _render_list_or_placeholder(
                _render_items(flatten.entries("title", "summary"), render_menu_entry),
                "과제 없음",
            ),
        ),
    )


def _render_assignment_pages(
    themed_courses: DataFrame, files: DataFrame, files_url: str
) -> DataFrame:
    def build_file_url(path: Column) -> Column:
        # Encode a leading '/', which would otherwise form a protocol-relative URL to another host.
        relative_path = F.regexp_replace(paths.encode_segments(path), r"\A/", "%2F")
        local_url = F.concat(F.lit(files_url), relative_path)
        return F.when(paths.is_external(path), path).otherwise(local_url)

    def render_attachment(file: Column) -> Column:
        label, path = file["label"], file["path"]
        link_html = _render_html(
            '<li>{} <a href="{}">{}</a></li>', label, build_file_url(path), path
        )
        return F.when(path != "", link_html).otherwise(
            _render_html("<li>{}</li>", label)
        )

    def render_run_group(group: Column) -> Column:
        commands = _render_items(
            group["commands"],
            lambda command: _render_html("<pre><code>{}</code></pre>", command),
        )
        return F.concat(
            _render_html("<h2>{}</h2>", run_label(group["label"])), commands
        )

    status = F.col("preview_status")
    preview_url = build_file_url(F.col("preview.path"))
    preview_html = (
        F.when(
            status == "not_loaded",
            _render_html('<iframe src="{}"></iframe>', preview_url),
        )
        .when(
            status == "ok", _render_html("<pre><code>{}</code></pre>", "preview_text")
        )
        .when(status == "load_failed", "<p>파일을 불러올 수 없음</p>")
    )
    assignments = flatten.assignments(themed_courses, keep=["name", "rgb"])
    return with_loaded_preview(assignments, files).select(
        *flatten.ASSIGNMENT_KEY,
        *_page_columns(
            "assignment",
            _course_path(F.col("assignment_pos")),
            3,
            F.col("title"),
            F.col("rgb"),
            _render_html('<nav><a href="index.html">← {}</a></nav>', "name"),
            _render_html(
                "<h1>{}</h1><p><small>{}</small></p><p>{}</p>",
                "title",
                "date",
                "summary",
            ),
            _render_tags(),
            _render_items("run", render_run_group),
            _render_list_or_placeholder(
                _render_items("files", render_attachment), "첨부 없음"
            ),
            F.concat(
                _render_html(
                    '<h2><a href="{}">{}</a></h2>', preview_url, "preview_label"
                ),
                preview_html,
            ),
        ),
    )


def render_pages(courses: DataFrame, files: DataFrame, files_url: str) -> DataFrame:
    """Return each page's `path`, `kind`, positions and `content`. `files_url` prefixes file links."""
    is_valid_color = (
        F.least(*(F.coalesce(channel, F.lit(-1)) for channel in "rgb")) >= 0
    )
    extra_cols = [
        name for name in courses.columns if name not in ("course_pos", "accent")
    ]
    themed_courses = course_accents(courses, *extra_cols).withColumn(
        "rgb", F.when(is_valid_color, F.col("accent_rgb")).otherwise(DEFAULT_ACCENT_RGB)
    )
    return union_by_name(
        _render_catalog_pages(courses),
        _render_course_pages(themed_courses),
        _render_assignment_pages(themed_courses, files, files_url),
    )


def export_site(
    courses: DataFrame, files: DataFrame, root: str, files_url: str = "/"
) -> DataFrame:
    """Write the site to `root` and return a manifest of its pages.

    Page URLs are stable across exports. Stale files from a previous export are overwritten with a
    deletion notice. Links point to the stored files hosted at `files_url`. If `files_url` is empty,
    the files are bundled into the export instead, and any that cannot be stored are also listed in
    the manifest, with their `problem`.
    """
    spark = courses.sparkSession
    pages = render_pages(courses, files, files_url or "../../../files/")
    if not files_url:
        bundled_files = filter_storable_files(files).withColumn(
            "path", labels.format_template("files/{}", F.col("path"))
        )
        pages = union_by_name(pages, bundled_files)
    pages = pages.withColumn("n_bytes", F.octet_length("content").cast("bigint"))
    with replacing(root, pages, _DELETED_PAGE_HTML.encode()):
        manifest = write_tree(pages, root)
        write_text(spark, f"{root}/style.css", _STYLESHEET)
        write_text(spark, f"{root}/index.html", _REDIRECT_TEMPLATE.format(FRONT_PAGE))
    return manifest.filter(F.isnotnull("kind") | F.isnotnull("problem"))
