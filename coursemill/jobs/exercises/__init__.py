"""Jobs that run the arithmetic exercises on every pair of user-entered operands."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators import arithmetic
from coursemill.sources.folders import output_folder
from coursemill.sources.site import Site


def numeric_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse input operands as integers or floats, with a rejection reason for invalid pairs."""
    return arithmetic.parse_pairs(Site(spark, data_dir).pairs).drop("mode")


def numeric_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract integer pairs; add and multiply mixed pairs."""
    results_df = arithmetic.with_results(
        arithmetic.parse_pairs(Site(spark, data_dir).pairs)
    )
    return results_df.select(
        "pair_id", "mode", "status", "difference", "total", "product"
    )


def numeric_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each mixed pair's integer to float, truncate its float and report the type names."""
    return arithmetic.convert_pairs(Site(spark, data_dir).pairs)


def numeric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output lines of both exercises, one row per line."""
    return arithmetic.report_lines(Site(spark, data_dir).pairs)


def integer_difference_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the subtraction exercise, write its report and quarantine rejected pairs."""
    report_df = arithmetic.difference_report(Site(spark, data_dir).pairs)
    return arithmetic.publish_report(
        report_df, output_folder(spark, output_dir), "line"
    )


def mixed_number_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the integer-and-float exercise, write its report and quarantine rejected pairs."""
    report_df = arithmetic.mixed_report(Site(spark, data_dir).pairs)
    output_path = output_folder(spark, output_dir)
    return arithmetic.publish_report(report_df, output_path, "sum_line", "product_line")
