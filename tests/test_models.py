"""Tests that models beat simple baselines on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F

from coursemill.functions.text import BROWSER_WHITESPACE
from coursemill.jobs import learning, readers
from coursemill.models.clicks import predict_search_clicks
from coursemill.models.k_means import with_clusters
from coursemill.models.recommendations import recommend_courses
from coursemill.models.tags import suggest_tags
from coursemill.models.topics import assignment_topics
from coursemill.sources.site import Site
from tests.support import at, clicks_by_session, make_df, read_rows, collect_rows


def read_assignments(data_dir: str) -> dict[tuple, dict]:
    return {
        (course["course_pos"], position): entry or {}
        for course in read_rows(data_dir, "courses")
        for position, entry in enumerate(course["assignments"] or [])
    }


def normalized_tags(entry: dict) -> set[str]:
    return {
        tag.strip(BROWSER_WHITESPACE).lower() for tag in entry.get("tags") or [] if tag
    } - {""}


def collect_ranked_lists(df, key_cols: list[str], item_col: str) -> dict[tuple, list]:
    """Return ranked items per key, asserting unique items, consecutive ranks and descending scores."""
    groups = defaultdict(list)
    for row in df.orderBy("rank").collect():
        groups[tuple(row[name] for name in key_cols)].append(row)
    for rows in groups.values():
        assert [row.rank for row in rows] == list(
            range(1, len({row[item_col] for row in rows}) + 1)
        )
        assert rows == sorted(rows, key=lambda row: -row.score)
    return {key: [row[item_col] for row in rows] for key, rows in groups.items()}


def test_tag_suggestions_beat_most_frequent_tag_baseline(spark, sample_site):
    tags = {
        key: normalized_tags(entry)
        for key, entry in read_assignments(sample_site).items()
    }
    train_counts = Counter(
        tag for (course, _), labels in tags.items() if course % 5 for tag in labels
    )
    result = learning.tag_suggestions(spark, sample_site)
    suggested = collect_ranked_lists(result, ["course_pos", "assignment_pos"], "tag")
    assert suggested.keys() == tags.keys()
    assert all(
        len(top_k) == 3 and set(top_k) <= set(train_counts)
        for top_k in suggested.values()
    )
    held_out = {
        key: labels for key, labels in tags.items() if labels and key[0] % 5 == 0
    }
    baseline = mean(
        train_counts.most_common(1)[0][0] in labels for labels in held_out.values()
    )
    assert (
        mean(suggested[key][0] in labels for key, labels in held_out.items())
        > baseline + 0.5
    )


def test_held_out_tags_do_not_leak_into_training(spark, odd_site):
    courses = read_rows(odd_site, "courses")
    before = collect_rows(suggest_tags(make_df(spark, "courses", courses)))
    assert len(before) == 3 * len(read_assignments(odd_site))
    for course in courses:
        if course["course_pos"] % 5 == 0:
            for entry in filter(None, course["assignments"] or []):
                entry["tags"] = ["leaked"]
    assert sorted(
        collect_rows(suggest_tags(make_df(spark, "courses", courses)))
    ) == sorted(before)


def test_adjacent_assignments_share_topics(spark, sample_site):
    rows = learning.assignment_topics(spark, sample_site).filter("has_text").collect()
    topics = {(row.course_pos, row.assignment_pos): row.topic for row in rows}
    agreement = mean(
        topic == topics[course, position + 1]
        for (course, position), topic in topics.items()
        if (course, position + 1) in topics
    )
    chance_agreement = sum(
        (count / len(topics)) ** 2 for count in Counter(topics.values()).values()
    )
    assert set(topics.values()) <= set(range(16))
    assert agreement > chance_agreement + 0.3


def test_subjects_with_large_disjoint_vocabularies_get_distinct_topics(spark):
    rng = random.Random(0)

    def make_assignment(subject: int) -> dict:
        return {
            "title": " ".join(f"s{subject}w{rng.randrange(1000)}" for _ in range(5))
        }

    courses = [
        {
            "course_pos": position,
            "assignments": [make_assignment(position % 8) for _ in range(10)],
        }
        for position in range(2000)
    ]
    subjects_by_topic = defaultdict(Counter)
    for row in assignment_topics(make_df(spark, "courses", courses)).collect():
        subjects_by_topic[row.topic][row.course_pos % 8] += 1
    assert (
        sum(max(counts.values()) for counts in subjects_by_topic.values())
        > 0.95 * 20_000
    )


def test_k_means_assigns_outliers_to_separate_clusters(spark):
    points = spark.range(200_000).selectExpr(
        "id", "IF(id < 3, 1e4 * (id + 1), id / 2e5) AS x"
    )
    clustered = with_clusters(points, ["x"], k=4, name="cluster")
    sizes = [row["count"] for row in clustered.groupBy("cluster").count().collect()]
    assert sorted(sizes) == [1, 1, 1, 199_997]


def test_k_means_assigns_every_point_to_nearest_centroid(spark):
    points = spark.range(20_000).selectExpr("pow(id, 1.5) AS x")
    clustered = with_clusters(points, ["x"], k=3, name="cluster")
    centroids = dict(clustered.groupBy("cluster").avg("x").collect())
    for x, cluster in clustered.collect():
        assert abs(x - centroids[cluster]) == min(
            abs(x - centroid) for centroid in centroids.values()
        )


def test_tag_suggestions_use_words_associated_with_many_rare_tags(spark):
    entries = [{"title": "spread", "tags": [f"rare {n:02}"]} for n in range(40)]
    entries += [{"title": "other", "tags": ["common", "usual", "plain"]}] * 5
    courses = [{"course_pos": 1, "assignments": entries}]
    suggested = suggest_tags(make_df(spark, "courses", courses)).filter(
        "assignment_pos = 0"
    )
    assert sorted(row.tag for row in suggested.collect()) == [
        "rare 00",
        "rare 01",
        "rare 02",
    ]


def test_recommendations_match_exhaustive_rule_ranking(spark):
    # Course 0 co-occurs evenly with 60 others. The last session has already visited most of them.
    sessions = (
        [[0, n] for n in range(1, 61)] + [[70]] * 5 + [[0], [0, *range(1, 57), 79]]
    )
    clicks = [
        (session, course)
        for session, visited in enumerate(sessions)
        for course in visited
    ]
    events = [
        (n, s, at(n), at(n), "select_course", str(c)) for n, (s, c) in enumerate(clicks)
    ]
    courses = make_df(spark, "courses", [(n, str(n)) for n in range(80)])
    recommended = recommend_courses(make_df(spark, "interactions", events), courses)
    result = recommended.orderBy("rank").collect()
    sessions[-1].pop()
    pair_counts = Counter(
        pair for seq in sessions for pair in [*pairwise(seq), *pairwise(seq[::-1])]
    )
    antecedent_counts = Counter(antecedent for antecedent, _ in pair_counts.elements())
    for session in (len(sessions) - 2, len(sessions) - 1):
        best_scores = defaultdict(float)
        for (antecedent, item), count in pair_counts.items():
            if antecedent in sessions[session] and item not in sessions[session]:
                best_scores[item] = max(
                    best_scores[item], count / (antecedent_counts[antecedent] + 2)
                )
        expected = sorted(best_scores.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
        actual = [
            (row.course_pos, row.score) for row in result if row.session_id == session
        ]
        assert len(actual) == 5 and actual[: len(expected)] == expected


@pytest.mark.parametrize("titles", [["Star Map", "star map", "Clay"], ["?", "?", " "]])
def test_every_assignment_with_text_gets_a_topic(spark, titles):
    entries = [{"title": title} for title in titles] + [
        None,
        {"summary": "", "tags": [None, ""]},
    ]
    courses = make_df(spark, "courses", [{"course_pos": 0, "assignments": entries}])
    rows = assignment_topics(courses).orderBy("assignment_pos").collect()
    assert [row.has_text for row in rows] == [True, True, True, False, False]
    assert all(row.has_text == (row.topic is not None) for row in rows)
    assert rows[0].topic == rows[1].topic


def split_train_holdout(data_dir: str) -> tuple[dict, dict]:
    """Return each session's training courses and the first click on its held-out course, if any."""
    train, held_out = {}, {}
    for session, clicks in clicks_by_session(data_dir).items():
        first_clicks = {}
        for click in clicks:
            if click.found:
                first_clicks.setdefault(click.course_pos, click)
        if len(first_clicks) >= 3:
            held_out[session] = first_clicks.popitem()[1]
        if first_clicks:
            train[session] = set(first_clicks)
    return train, held_out


def collect_validated_recommendations(spark, data_dir: str) -> dict[tuple, list]:
    train, _ = split_train_holdout(data_dir)
    catalog = {course["course_pos"] for course in read_rows(data_dir, "courses")}
    result = learning.course_recommendations(spark, data_dir)
    rankings = collect_ranked_lists(result, ["session_id", "n_known"], "course_pos")
    for session, visited in train.items():
        recommended = rankings.get((session, len(visited)), [])
        assert set(recommended) <= catalog - visited and len(recommended) == min(
            5, len(catalog - visited)
        )
    return rankings


def test_recommendations_beat_popularity_baseline(spark, sample_site):
    train, held_out = split_train_holdout(sample_site)
    rankings = collect_validated_recommendations(spark, sample_site)
    popular = [
        pos
        for pos, _ in Counter(
            c for visited in train.values() for c in visited
        ).most_common()
    ]
    hits = [c.course_pos in rankings[s, len(train[s])] for s, c in held_out.items()]
    baseline = [
        click.course_pos in [pos for pos in popular if pos not in train[session]][:5]
        for session, click in held_out.items()
    ]
    assert mean(hits) > mean(baseline) + 0.25


def test_held_out_clicks_do_not_leak_into_training(spark, odd_site, at_scale):
    _, held_out = split_train_holdout(odd_site)
    courses = read_rows(odd_site, "courses")
    # A course without an id is never clicked. Assign it one and redirect all held-out clicks to it.
    next(course for course in courses if course["id"] is None)["id"] = "elsewhere"
    events = read_rows(odd_site, "interactions")
    for event in events:
        cutoff = held_out.get(event["session_id"])
        if cutoff and event["ts"] and (event["ts"], event["event_id"]) >= cutoff[:2]:
            event["arg"] = "elsewhere"
    perturbed_result = recommend_courses(
        make_df(spark, "interactions", events), make_df(spark, "courses", courses)
    )
    actual = collect_ranked_lists(
        perturbed_result, ["session_id", "n_known"], "course_pos"
    )
    assert actual == collect_validated_recommendations(spark, odd_site)


def test_click_model_meets_auc_threshold_and_is_calibrated(spark, sample_site):
    rows = learning.search_click_model(spark, sample_site).filter("held_out").collect()
    clicked, abandoned = (
        [r.p_click for r in rows if r.clicked == label] for label in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in clicked for neg in abandoned)
    assert auc > 0.78
    assert mean(clicked + abandoned) == pytest.approx(
        len(clicked) / len(rows), abs=0.05
    )


def test_held_out_sessions_do_not_leak_into_click_model(spark, odd_site):
    site = Site(spark, odd_site)
    predictions = predict_search_clicks(site.events, site.courses)
    searches = readers.typed_searches(spark, odd_site).filter("term != ''")
    searches = searches.select("event_id", "clicked")
    assert collect_rows(
        predictions.select(searches.columns), "event_id"
    ) == collect_rows(searches, "event_id")
    train_only = predict_search_clicks(
        site.events.filter(F.col("session_id") % 5 != 0), site.courses
    )
    assert collect_rows(train_only, "event_id") == collect_rows(
        predictions.filter("NOT held_out"), "event_id"
    )
