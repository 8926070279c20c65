"""UI label templates for displaying catalog values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display templates; `{}` is a value placeholder.
COURSE_CODE_TEMPLATE = "과목 {}"
COURSE_TOTAL_TEMPLATE = "{}개 과목"
ASSIGNMENT_TOTAL_TEMPLATE = "{}개 과제"
CARD_COUNT_TEMPLATE = "과제 {}개"
DEFAULT_RUN_LABEL = "실행"
DIFFERENCE_TEMPLATE = "{} - {} = {}"
SUM_TEMPLATE = "{} 와 {}의 합은 {}"
PRODUCT_TEMPLATE = "{} 와 {}의 곱은 {}"
TYPES_TEMPLATE = "x의 자료형은 {}, y의 자료형은 {}"


def format_template(template: str, *values: Column) -> Column:
    """Fill the template's `{}` placeholders in order; return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), F.lit(suffix)]
    return F.concat(*parts)
