"""The two arithmetic exercises, applied to a table of user-entered pairs.

Mode 'int' subtracts two integers. Mode 'mixed' adds and multiplies an integer and a float. Invalid
input never fails a job: the row gets an error status and null values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import labels, numbers
from coursemill.sources.folders import write_table
from coursemill.sources.versions import VersionStore

INT = "int"
MODE_MIXED = "mixed"
STATUS_OK = "ok"


def parse_pairs(pairs: DataFrame) -> DataFrame:
    """Parse each pair into `mode`, `status` and, if valid, `x` and either `y_int` or `y_float`."""
    mode = F.col("mode")
    x_text = F.col("x_text")
    y_text = F.col("y_text")
    y_matches_pattern = F.when(mode == INT, y_text.rlike(numbers.INTEGER_PATTERN)).when(
        mode == MODE_MIXED, y_text.rlike(numbers.FLOAT_PATTERN)
    )
    y_in_range = F.col("y_int").isNotNull() | numbers.is_finite(F.col("y_float"))
    status = (
        F.when(F.col("has_form") & F.col("x").isNotNull() & y_in_range, STATUS_OK)
        .when(F.col("has_form"), "out_of_range")
        .when(mode.isin(INT, MODE_MIXED), "not_a_number")
        .otherwise("bad_mode")
    )
    values = {
        "x": x_text.try_cast("bigint"),
        "y_int": F.when(mode == INT, y_text.try_cast("bigint")),
        "y_float": F.when(mode == MODE_MIXED, y_text.try_cast("double")),
    }
    valid_values = [
        F.when(F.col("status") == STATUS_OK, F.col(name)).alias(name) for name in values
    ]
    return (
        pairs.withColumn("x_text", numbers.normalize_digits("x_raw"))
        .withColumn("y_text", numbers.normalize_digits("y_raw"))
        .withColumns(
            {
                "has_form": x_text.rlike(numbers.INTEGER_PATTERN) & y_matches_pattern,
                **values,
            }
        )
        .withColumn("status", status)
        .select("pair_id", "mode", "status", *valid_values)
    )


def with_results(parsed: DataFrame) -> DataFrame:
    """Add the exact `difference` for integer pairs, and `total` and `product` for mixed pairs."""
    x, decimal_type = F.col("x"), "decimal(19,0)"
    return parsed.withColumns(
        {
            "difference": x.cast(decimal_type) - F.col("y_int").cast(decimal_type),
            "total": x.cast("double") + F.col("y_float"),
            "product": x.cast("double") * F.col("y_float"),
        }
    )


def with_output_lines(results: DataFrame) -> DataFrame:
    """Add the formatted `difference_line`, `sum_line` and `product_line` where applicable."""
    double_columns = ("y_float", "total", "product")
    formatted = {
        f"_{name}": numbers.six_decimals(F.col(name)) for name in double_columns
    }

    def format_line(template: str, *columns: str) -> Column:
        return labels.format_template(template, *map(F.col, columns))

    lines = {
        "difference_line": format_line(
            labels.DIFFERENCE_TEMPLATE, "x", "y_int", "difference"
        ),
        "sum_line": format_line(labels.SUM_TEMPLATE, "x", "_y_float", "_total"),
        "product_line": format_line(
            labels.PRODUCT_TEMPLATE, "_y_float", "x", "_product"
        ),
    }
    return results.withColumns(formatted).withColumns(lines).drop(*formatted)


def _conversion_columns() -> list[Column]:
    return [
        F.col("x").cast("double").alias("x_float"),
        numbers.truncate_to_bigint(F.col("y_float")).alias("y_int"),
    ]


def _type_lines() -> list[Column]:
    """Build the lines that report a valid mixed pair's types before and after conversion."""

    def format_line(x: Column, y: Column) -> Column:
        text = labels.format_template(labels.TYPES_TEMPLATE, F.typeof(x), F.typeof(y))
        return F.when(
            (F.col("status") == STATUS_OK) & (F.col("mode") == MODE_MIXED), text
        )

    before = format_line(F.col("x"), F.col("y_float"))
    after = format_line(*_conversion_columns())
    return [before.alias("types_before"), after.alias("types_after")]


def convert_pairs(pairs: DataFrame) -> DataFrame:
    """Cast each mixed pair's `x` to double and `y` to bigint, reporting types before and after."""
    return parse_pairs(pairs.filter(F.col("mode") == MODE_MIXED)).select(
        "pair_id",
        "status",
        "x",
        F.col("y_float").alias("y"),
        *_conversion_columns(),
        *_type_lines(),
    )


def report_lines(pairs: DataFrame) -> DataFrame:
    """Return one row per output line of either exercise for each valid pair."""
    lines = F.array_compact(
        F.array("difference_line", "sum_line", *_type_lines(), "product_line")
    )
    return with_output_lines(with_results(parse_pairs(pairs))).select(
        "pair_id", "mode", F.posexplode(lines).alias("line_pos", "line")
    )


def difference_report(pairs: DataFrame) -> DataFrame:
    """Run the subtraction exercise for every pair in mode 'int'."""
    return with_output_lines(
        with_results(parse_pairs(pairs.filter(F.col("mode") == INT)))
    ).select(
        "pair_id",
        "status",
        "x",
        F.col("y_int").alias("y"),
        "difference",
        F.col("difference_line").alias("line"),
    )


def mixed_report(pairs: DataFrame) -> DataFrame:
    """Run the integer-and-float exercise for every pair in mode 'mixed'."""
    return with_output_lines(
        with_results(parse_pairs(pairs.filter(F.col("mode") == MODE_MIXED)))
    ).select(
        "pair_id",
        "status",
        *_conversion_columns(),
        "total",
        "product",
        "sum_line",
        "product_line",
    )


def publish_report(report: DataFrame, root: str, *line_columns: str) -> DataFrame:
    """Write the report table, text lines and rejected pairs separately; return the saved table."""
    with VersionStore(report.sparkSession, root).write() as folder:
        saved_report = write_table(report, f"{folder}/report")
        is_valid = F.col("status") == STATUS_OK
        lines = saved_report.filter(is_valid).select(F.concat_ws("\n", *line_columns))
        lines.write.text(f"{folder}/lines")
        saved_report.filter(~is_valid).select("pair_id", "status").write.parquet(
            f"{folder}/rejected"
        )
    return saved_report
