"""Publish output at paths that are stable across runs.

Nothing is ever deleted. A run overwrites the files it shares with previous runs and replaces the
content of stale files with a placeholder. To recover from an interrupted run, run it again.
"""

import shutil
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.plans.arrow_rows import Batches, iter_rows
from coursemill.plans.joins import union_by_name
from coursemill.session import parallelism
from coursemill.sources.file_tree import write_tree
from coursemill.sources.folders import as_uri, list_names
from coursemill.sources.stores import open_store
from coursemill.sources.versions import VersionStore, publish_tables


@contextmanager
def replacing(root: str, files: DataFrame, stand_in: bytes) -> Iterator[None]:
    """Wrap a block that writes each `path` in `files`, then overwrite stale files with `stand_in`.

    Paths are recorded in a manifest before they are written, so stale files from an interrupted
    run are covered too, and files that other writers put under `root` are left untouched.
    """
    manifest = VersionStore(files.sparkSession, f"{root}/_written")
    paths = files.select("path")
    if not manifest.latest():
        publish_tables(manifest.root, paths=paths)
        yield
        return
    tracked_paths = publish_tables(
        manifest.root, paths=union_by_name(manifest.read("paths"), paths).distinct()
    )["paths"]
    yield
    write_tree(
        tracked_paths.join(paths, "path", "left_anti").withColumn(
            "content", F.lit(stand_in)
        ),
        root,
    )
    publish_tables(manifest.root, paths=paths)


def publish_in_place(
    root: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish tables as a new version of `root`, and copy each to `<root>/<name>.parquet`.

    Any SQL engine can read that folder by its fixed path. The folder is not replaced atomically,
    so readers that need a consistent snapshot should use `VersionStore`.
    """
    spark = next(iter(tables.values())).sparkSession
    existing_files = {
        name: list_names(spark, f"{root}/{name}.parquet") for name in tables
    }
    for name, parts in existing_files.items():
        if not all(part.startswith("copy-") for part in parts):
            raise FileExistsError(
                f"{root}/{name}.parquet holds files that came from elsewhere."
            )
    published = publish_tables(root, **tables)
    version = VersionStore(spark, root).latest().rpartition("/")[2]

    def list_part_files(folder: str) -> list[str]:
        names = list_names(spark, f"{root}/{version}/{folder}")
        return [
            f"{version}/{folder}/{name}" for name in names if name.startswith("part-")
        ]

    source_by_target = {}
    for name, df in published.items():
        table_files = {
            f"copy-{index:06d}.parquet": part
            for index, part in enumerate(list_part_files(name))
        }
        if stale_files := set(existing_files[name]) - set(table_files):
            df.limit(0).write.parquet(f"{root}/{version}/{name}-empty")
            table_files |= dict.fromkeys(
                stale_files, list_part_files(f"{name}-empty")[0]
            )
        source_by_target |= {
            f"{name}.parquet/{target}": source for target, source in table_files.items()
        }
    copy_plan = spark.createDataFrame(
        pa.table(
            {"source": [*source_by_target.values()], "target": [*source_by_target]}
        )
    )
    partitioned = copy_plan.repartition(min(len(source_by_target), parallelism(spark)))
    partitioned.mapInArrow(
        partial(_copy_files, as_uri(spark, root)), copy_plan.schema
    ).count()
    return published


def _copy_files(uri: str, batches: Batches) -> Batches:
    store = open_store(uri)
    for batch in batches:
        for source, target in iter_rows([batch], "source", "target"):
            with store.open(source) as reader, store.create(target) as writer:
                shutil.copyfileobj(reader, writer)
        yield batch
