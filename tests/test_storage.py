"""Tests for data sources, scratch storage and output publishing."""

import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursemill import cli
from coursemill.jobs import catalog
from coursemill.jobs.files import content_scan
from coursemill.sources import file_tree
from coursemill.sources.folders import Scratch, shared_root
from coursemill.sources.in_place import publish_in_place
from coursemill.sources.site import Site
from coursemill.sources.stores import MountedStore, RemoteStore
from coursemill.sources.versions import VersionStore, publish_tables
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    settings,
    write_site,
)


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_catalog_round_trips(spark, odd_site, tmp_path, file_format):
    Site(spark, odd_site).courses.write.save(
        f"{tmp_path}/courses.{file_format}", file_format
    )
    loaded = catalog.catalog_scan(spark, str(tmp_path), file_format)
    assert_same_rows(loaded, read_rows(odd_site, "courses"))
    landing = catalog.landing_page
    assert collect_rows(landing(spark, str(tmp_path))) == collect_rows(
        landing(spark, odd_site)
    )


def test_input_course_without_position_raises(spark, tmp_path):
    (tmp_path / "courses.json").write_text('{"id": "a"}')
    with pytest.raises(PySparkException, match="has no course_pos"):
        catalog.catalog_totals(spark, str(tmp_path)).collect()


def test_jobs_do_not_modify_session_config(spark, odd_site):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    before = session.conf.getAll
    catalog.landing_page(session, odd_site).collect()
    assert session.conf.getAll == before


def test_published_tables_are_overwritten_in_place(spark, tmp_path):
    for n_rows in (30, 1):
        publish_in_place(
            str(tmp_path), {"numbers": spark.range(0, n_rows, 1, min(n_rows, 3))}
        )
        assert len(read_rows(str(tmp_path), "numbers")) == n_rows
    spark.range(1).write.parquet(f"{tmp_path}/foreign.parquet")
    with pytest.raises(FileExistsError):
        publish_in_place(str(tmp_path), {"foreign": spark.range(2)})


def test_5000_byte_path_round_trips(spark, tmp_path):
    files = {"/".join(["n" * 200] * 25): "far", "near": "by"}
    site = write_site(
        tmp_path / "site", site_files=[(p, t.encode()) for p, t in files.items()]
    )
    scanned = content_scan(spark, site, str(tmp_path / "out"))
    assert dict(collect_rows(scanned.select("path", "text"))) == files


def test_write_tree_reports_unwritable_file_without_failing(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    files_df = make_df(spark, "site_files", [("taken", b"1"), ("free", b"2")])
    errors = dict(collect_rows(file_tree.write_tree(files_df, str(tmp_path))))
    assert errors["taken"] and not errors["free"]


def test_each_directory_is_created_once(tmp_path, monkeypatch):
    monkeypatch.setattr(os, "mkdir", Mock(wraps=os.mkdir))
    store = MountedStore(f"{tmp_path}/")
    for n in range(40):
        store.create(f"subject/course/week{n // 2}/{n}.txt").close()
    assert os.mkdir.call_count == 22


def test_each_directory_is_written_by_few_tasks(spark, tmp_path):
    files = [(f"course{n % 100}/{n}.txt", str(n).encode()) for n in range(2000)]
    # AQE would otherwise coalesce these small partitions into a single task.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        written_df = file_tree.write_tree(
            make_df(spark, "site_files", files), str(tmp_path)
        )
    dir_task_pairs = set(
        collect_rows(
            written_df.select(F.substring_index("path", "/", 1), F.input_file_name())
        )
    )
    n_tasks = len({task for _, task in dir_task_pairs})
    assert n_tasks > 1 and len(dir_task_pairs) < 100 + n_tasks
    assert sorted(collect_rows(file_tree.read_tree(spark, str(tmp_path)))) == sorted(
        files
    )


def test_list_tree_prefetches_limited_small_files_per_directory(spark, tmp_path):
    files = {"few/empty": b"", "few/note": b"1", "large/video": bytes(100_000)}
    files |= {f"many/{n}": b"2" for n in range(50)}
    file_tree.write_tree(make_df(spark, "site_files", files.items()), str(tmp_path))
    prefetched = file_tree.list_tree(spark, str(tmp_path)).filter(
        F.isnotnull("content")
    )
    assert Counter(row.path.split("/")[0] for row in prefetched.collect()) == {
        "few": 2,
        "many": 16,
    }
    assert sorted(collect_rows(file_tree.read_tree(spark, str(tmp_path)))) == sorted(
        files.items()
    )


def test_filter_storable_files_drops_only_invalid_paths(spark):
    valid_paths = ["한/글/😀/c", ".a/...", "..b/c.", "é" * 127 + "e/" + "n" * 255]
    invalid_paths = [
        "한",
        "한/글/😀",
        "",
        ".",
        "..",
        "/d",
        "d/",
        "d//e",
        "d/./e",
        "../d",
        "\0",
        "é" * 128,
    ]
    files_df = make_df(
        spark, "site_files", [(path, b"") for path in valid_paths + invalid_paths]
    )
    assert sorted(
        path for path, _ in collect_rows(file_tree.filter_storable_files(files_df))
    ) == sorted(valid_paths)


def test_single_directory_and_its_large_files_are_distributed_across_tasks(
    spark, tmp_path
):
    files = [(f"all/note{n}", b"x") for n in range(2000)]
    files += [(f"all/video{n}", bytes(2 << 20)) for n in range(32)]
    written_df = file_tree.write_tree(
        make_df(spark, "site_files", files), str(tmp_path)
    )
    read_df = file_tree.read_tree(spark, str(tmp_path))
    for df, task_col in (
        (written_df, F.input_file_name()),
        (read_df, F.spark_partition_id()),
    ):
        file_counts = Counter(
            collect_rows(df.select(F.col("path").contains("video"), task_col))
        )
        assert file_counts.total() == len(files)
        assert all(
            n <= (16 if is_video else 1900) for (is_video, _), n in file_counts.items()
        )


def test_mounted_and_remote_stores_overwrite_and_read_whole_files(tmp_path):
    files = {f"a/{n % 3}/{n}": bytes([n]) * n * 2000 for n in range(100)}
    for store in (
        MountedStore(f"{tmp_path}/"),
        RemoteStore(fs.LocalFileSystem(), f"{tmp_path}/"),
    ):
        for path, content in files.items():
            store.write(path, content + b"longer")
            store.write(path, content)
        assert dict(store.contents(iter(files))) == files


def test_catalog_publish_is_idempotent(spark, odd_site, tmp_path):
    def flatten_field(parents: list, field: str) -> list:
        return [child for parent in parents if parent for child in parent[field] or []]

    expected = []
    for course in read_rows(odd_site, "courses"):
        entries = flatten_field([course], "assignments")
        child_lists = [
            entries,
            *(flatten_field(entries, field) for field in ("tags", "files", "run")),
        ]
        child_lists.append(flatten_field(child_lists[-1], "commands"))
        expected.append((course["course_pos"], course["id"], *map(len, child_lists)))
    for _ in range(2):
        counts = catalog.catalog_publish(spark, odd_site, str(tmp_path))
        assert collect_rows(counts, "course_pos") == sorted(expected)


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    root = str(tmp_path)
    publish_tables(root, left=spark.range(1), right=spark.range(1))
    failing_df = spark.range(2).select(
        F.raise_error(F.lit("stopped")).cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish_tables(root, left=spark.range(2), right=failing_df)
    assert VersionStore(spark, root).read("left").count() == 1
    publish_tables(root, left=spark.range(3), right=spark.range(3))
    assert VersionStore(spark, root).read("left").count() == 3


def test_scratch_uses_shared_root_and_is_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.path.startswith(shared_root(spark))
        assert scratch.keep(spark.range(3)).count() == 3
    assert not Path(scratch.path.removeprefix("file:")).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_read_tree_reads_all_files_in_deeply_nested_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "FIRST_PASS_FOLDERS", 1)
    monkeypatch.setattr(file_tree, "LATER_PASS_FOLDERS", 4)
    monkeypatch.setattr(file_tree, "ROWS_PER_BATCH", 2)
    root = tmp_path / "my tree 100%"
    files = {
        "_SUCCESS": b"",
        ".x.crc": b"1",
        "_a/.b/c:d*.gz": b"2",
        "k=v/한 글": b"3" * 300_000,
    }
    files |= {"deep/" * depth + "leaf": b"4" for depth in range(12)}
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    assert dict(collect_rows(file_tree.read_tree(spark, str(root)))) == files


def test_cli_passes_options_and_saves_result(spark, odd_site, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["course_search_summary", odd_site, "--term", "", "--save", output_path])
    summaries = spark.read.parquet(output_path).collect()
    assert summaries and all(row.n_matches == row.n_assignments for row in summaries)
