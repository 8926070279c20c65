"""Machine learning jobs that train a model on the site's tables and score every row."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.models import clicks, recommendations, tags, topics
from coursemill.sources.site import Site


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags per assignment to make untagged assignments easier to find in search."""
    return tags.suggest_tags(Site(spark, data_dir).courses)


def assignment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assignments into topics by their text, so that readers can browse across courses."""
    return topics.assignment_topics(Site(spark, data_dir).courses)


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five courses that each session is most likely to open next."""
    site = Site(spark, data_dir)
    return recommendations.recommend_courses(site.events, site.courses)


def search_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each search query leads to a click, to identify search abandonment."""
    site = Site(spark, data_dir)
    return clicks.predict_search_clicks(site.events, site.courses)
