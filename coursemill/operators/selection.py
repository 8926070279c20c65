"""Track the selected assignment across runs of searches.

This is the only page state that a window function cannot compute: a search with multiple matches
replaces the selection only if it is not among them, so each result depends on the previous one.
A run belongs to a single course. Its searches are shuffled to a task that receives the course's
texts once and tests each search against the selected entry only, so menus are never shuffled.

State transitions compose. When a run spans slices of a hot session, each segment is first reduced
to one mapping. The mappings determine each segment's initial selection, after which all segments
are processed in parallel.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coursemill.operators.events import EVENT_ORDER
from coursemill.operators.menus import search_texts
from coursemill.plans.arrow_rows import Batches, to_record_batches, iter_rows
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.timeline import SLICE

# To limit skew, a hot course's runs are salted into buckets (`lane`) of about this many searches.
SEARCHES_PER_LANE = 200_000

_RUN_KEY = ["session_id", "run"]
_SEGMENT_KEY = [*_RUN_KEY, SLICE]
_SELECTION_SCHEMA = pa.schema(
    {"event_id": pa.int64(), "id": pa.string(), "pos": pa.int32()}
)
_MAPPING_SCHEMA = pa.schema(
    {
        **dict(zip(_SEGMENT_KEY, (pa.int64(), pa.int64(), pa.int32()))),
        "start_id": pa.string(),
        "origins": pa.list_(pa.string()),
        "outcomes": pa.list_(pa.string()),
    }
)


def fold_searches(searches: DataFrame, courses: DataFrame, n_tasks: int) -> DataFrame:
    """Return the `id` and `pos` of the assignment shown after each search, keyed by `event_id`.

    `searches` must have the session and ordering columns, plus the slice if sessions are sliced;
    the `run` and the `start_id` selected before it; `course_pos` and the normalized `term`; and
    the `first_id` and `first_pos` of the first match.
    """
    if SLICE in searches.columns:
        start_id = F.when(F.isnull("handed"), F.col("start_id")).otherwise(
            F.col("handed.id")
        )
        joined = skew_safe_join(
            searches,
            _segment_start_selections(searches, courses, n_tasks),
            _SEGMENT_KEY,
        )
        searches = joined.withColumn("start_id", start_id).drop("handed")
    else:
        searches = searches.withColumn(SLICE, F.lit(0))
    return _partition_with_course_header(searches, courses, n_tasks).mapInArrow(
        lambda batches: to_record_batches(
            _resolve_selections(batches), _SELECTION_SCHEMA
        ),
        from_arrow_schema(_SELECTION_SCHEMA),
    )


def _partition_with_course_header(
    searches: DataFrame, courses: DataFrame, n_tasks: int
) -> DataFrame:
    """Partition and sort searches by course and salt, each group led by an `ids`/`texts` row."""
    salt_counts = searches.groupBy("course_pos").agg(
        F.ceil(F.count("*") / SEARCHES_PER_LANE).alias("n")
    )
    headers = skew_safe_join(courses, salt_counts, "course_pos", "inner").select(
        "course_pos",
        F.col("assignments.id").alias("ids"),
        search_texts().alias("texts"),
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("lane"),
    )
    salt = F.pmod(F.xxhash64(*_SEGMENT_KEY), "n")
    salted_searches = skew_safe_join(searches, salt_counts, "course_pos").withColumn(
        "lane", salt
    )
    return (
        union_by_name(headers, salted_searches.drop("n"))
        .repartition(n_tasks, "course_pos", "lane")
        .sortWithinPartitions("course_pos", "lane", *_SEGMENT_KEY, *EVENT_ORDER)
    )


def _segment_start_selections(
    searches: DataFrame, courses: DataFrame, n_tasks: int
) -> DataFrame:
    """Return the initial selection (`handed`) for each segment of the runs that span slices."""
    runs = searches.groupBy(*_RUN_KEY).agg((F.min(SLICE) < F.max(SLICE)).alias("spans"))
    multi_slice_searches = skew_safe_join(
        searches, runs.where("spans"), _RUN_KEY, "left_semi"
    )
    return (
        _partition_with_course_header(multi_slice_searches, courses, n_tasks)
        .mapInArrow(_build_selection_mappings, from_arrow_schema(_MAPPING_SCHEMA))
        .groupBy(*_RUN_KEY)
        .applyInArrow(
            _propagate_selection,
            f"session_id bigint, run bigint, {SLICE} int, id string",
        )
        .select(*_SEGMENT_KEY, F.struct("id").alias("handed"))
    )


class _CourseSearchIndex:
    """A course's search texts, indexed by assignment id. A null id never matches any entry."""

    def __init__(self, ids: list[str | None], texts: list[str]):
        self.entries = defaultdict(list)
        for position, (assignment_id, text) in enumerate(zip(ids, texts)):
            self.entries[assignment_id].append((position, text))
        self.entries[None] = []

    def first_match(self, assignment_id: str | None, term: str) -> int | None:
        return next(
            (pos for pos, text in self.entries.get(assignment_id, ()) if term in text),
            None,
        )


def _pieces(
    batches: Batches,
) -> Iterator[tuple[_CourseSearchIndex, list, str | None, Iterator[tuple]]]:
    """Yield each segment's course search index, key, initial selection and searches."""
    search_cols = ("event_id", "term", "first_id", "first_pos")
    rows = iter_rows(batches, *_SEGMENT_KEY, "start_id", *search_cols, "ids", "texts")
    for (*segment_key, start_id), group_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
        if segment_key[0] is None:
            index = _CourseSearchIndex(*next(group_rows)[-2:])
        else:
            yield index, segment_key, start_id, (row[4:-2] for row in group_rows)


def _resolve_selections(batches: Batches) -> Iterator[tuple]:
    for index, _, selected_id, searches in _pieces(batches):
        for event_id, term, first_id, first_pos in searches:
            if (position := index.first_match(selected_id, term)) is None:
                selected_id, position = first_id, first_pos
            yield event_id, selected_id, position


def _build_selection_mappings(batches: Batches) -> Batches:
    """For each segment, map every possible initial selection to its final selection."""
    for index, segment_key, start_id, searches in _pieces(batches):
        origins_by_selection, noop_terms = {
            origin: [origin] for origin in index.entries
        }, set()
        for _, term, first_id, _ in searches:
            if term in noop_terms:
                continue
            for selected_id in [
                s for s in origins_by_selection if index.first_match(s, term) is None
            ]:
                remapped_origins = origins_by_selection.pop(selected_id)
                origins_by_selection.setdefault(first_id, []).extend(remapped_origins)
                noop_terms.clear()
            noop_terms.add(term)
        pairs = [
            (origin, outcome)
            for outcome, origins in origins_by_selection.items()
            for origin in origins
        ]
        yield from to_record_batches(
            [(*segment_key, start_id, *zip(*pairs))], _MAPPING_SCHEMA
        )


def _propagate_selection(pieces: pa.Table) -> pa.Table:
    """Propagate a run's selection through its segments. The timeline bounds the segment count."""
    pieces = pieces.sort_by(SLICE)
    start_ids = [pieces["start_id"][0].as_py()]
    for origins, outcomes in zip(pieces["origins"], pieces["outcomes"]):
        mapping = dict(zip(origins.as_py(), outcomes.as_py()))
        start_ids.append(mapping.get(start_ids[-1], mapping[None]))
    return pieces.select(_SEGMENT_KEY).append_column(
        "id", pa.array(start_ids[:-1], pa.string())
    )
