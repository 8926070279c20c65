"""Tests that crawl the static site export, following links as a browser would."""

from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import unquote, urlsplit

from coursemill.jobs.catalog import static_site_export
from coursemill.operators import export
from tests.support import read_rows, write_site


class Page(HTMLParser):
    def __init__(self, path: Path):
        super().__init__()
        self.links, self.tags, self.text = [], [], ""
        self.feed(path.read_text(encoding="utf-8"))

    def handle_starttag(self, tag, attrs):
        self.tags.append(tag)
        for name, value in attrs:
            if name in ("href", "src") or value.startswith("0; url="):
                self.links.append(value.removeprefix("0; url="))

    def handle_data(self, data):
        self.text += data


def crawl(root: Path) -> dict[str, Page]:
    """Return the pages reachable from the root index, keyed by relative path."""
    pages, pending = {}, [root / "index.html"]
    while pending:
        path = pending.pop().resolve()
        if path not in pages:
            pages[path] = Page(path)
            relative_links = (
                link for link in pages[path].links if not link.startswith(("/", "http"))
            )
            pending += [
                path.parent / link for link in relative_links if link.endswith(".html")
            ]
    del pages[root / "index.html"]
    return {path.relative_to(root).as_posix(): page for path, page in pages.items()}


def test_every_course_and_assignment_has_a_reachable_page(
    spark, odd_site, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "CARDS_PER_PAGE", 5)
    manifest = static_site_export(spark, odd_site, str(tmp_path)).collect()
    pages = crawl(tmp_path)
    assert sorted(pages) == sorted(row.path for row in manifest)
    page_text = {
        (row.course_pos, row.assignment_pos): pages[row.path].text for row in manifest
    }
    for course in read_rows(odd_site, "courses"):
        assert (course["name"] or "") in page_text[course["course_pos"], None]
        for position, entry in enumerate(course["assignments"] or []):
            assert (entry and entry["summary"] or "") in page_text[
                course["course_pos"], position
            ]


def test_bundled_export_escapes_text_and_is_overwritten_on_rerun(spark, tmp_path):
    # Synthetic XSS payloads: neither the markup nor the javascript: URL should take effect.
    payload, path = '"><script>alert(1)</script>', "d/a #1?.py"
    entry = dict(
        title=payload, preview={"path": path}, files=[{"path": "javascript:alert(1)"}]
    )
    data_dir = write_site(
        tmp_path / "full",
        courses=[
            {
                "course_pos": 7,
                "name": payload,
                "accent": payload,
                "assignments": [entry],
            }
        ],
        site_files=[(path, b"print('<script>')")],
    )
    root = tmp_path / "site"
    static_site_export(spark, data_dir, str(root), files_url="")
    pages = crawl(root)
    assert not any("script" in page.tags for page in pages.values())
    detail_page = pages["courses/0/7/0.html"]
    assert payload in detail_page.text and "print('<script>')" in detail_page.text
    assert not any(urlsplit(link).scheme for link in detail_page.links)
    folder = root / "courses/0/7"
    assert (
        folder / unquote(urlsplit(detail_page.links[-1]).path)
    ).read_bytes() == b"print('<script>')"

    static_site_export(spark, write_site(tmp_path / "empty"), str(root))
    assert list(crawl(root)) == [export.FRONT_PAGE]


def test_rerun_purges_removed_course_and_preserves_other_urls(spark, tmp_path):
    def make_course(position: int, name: str) -> dict:
        return {
            "course_pos": position,
            "name": name,
            "assignments": [{"title": f"{name} one"}],
        }

    root = tmp_path / "site"
    retained = make_course(1, "Staying")
    full_site = write_site(
        tmp_path / "both", courses=[retained, make_course(2, "Withdrawn")]
    )
    before = static_site_export(spark, full_site, str(root)).collect()
    (root / "courses" / "own.txt").write_text("put here by hand")
    after = static_site_export(
        spark, write_site(tmp_path / "one", courses=[retained]), str(root)
    )
    assert {row.path for row in after.collect()} == {
        r.path for r in before if r.course_pos != 2
    }
    assert not any(
        b"Withdrawn" in path.read_bytes() for path in root.rglob("*") if path.is_file()
    )
    assert "Staying one" in crawl(root)["courses/0/1/0.html"].text
    assert (root / "courses" / "own.txt").read_text() == "put here by hand"
