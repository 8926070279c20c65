"""Strict JSON parsing against an explicit schema.

For duplicate keys only the last value is used, whatever the earlier ones contain. Unknown fields
are ignored. A non-string value in a string field is read as its JSON text, with number literals
preserved. A type mismatch in an array or struct field makes the document malformed.

Spark's parser handles typical documents, but it reformats decimals and mishandles duplicate keys.
The few documents that may be affected are normalized in Python and parsed again.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches the start of a number that is not a plain integer. A false positive inside a string only
# affects performance.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"


def with_parsed_json(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse the single JSON object in `text` into `output_col`, which is null if it is malformed.

    Spark's parser ignores anything after the first JSON value. To reject trailing content, the
    text must parse both as an object member and as the only element of an array.
    """
    envelope = StructType().add("value", schema).add("corrupt", StringType())
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")), envelope, _STRICT_JSON_OPTIONS
    )
    n_values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    native_result = F.col("_parsed.value")
    can_use_native = (
        (F.col("_n_values") == 1)
        & F.isnull("_parsed.corrupt")
        & ~text.rlike(_LOSSY_NUMBER_PATTERN)
        & ~F.to_json(native_result).contains('{\\"')
    )

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_normalize_document(text, schema) for text in texts.to_pylist()],
            pa.string(),
        )

    normalized = F.arrow_udf(normalize_batch, "string")(
        F.when(~F.col("_is_plain"), text)
    )
    document = F.when(F.col("_is_plain"), native_result).otherwise(
        F.from_json(normalized, schema)
    )
    return (
        df.select("*", _pushdown_barrier(_parsed=parsed, _n_values=n_values))
        .select("*", _pushdown_barrier(_is_plain=can_use_native.eqNullSafe(True)))
        .select(*df.columns, _pushdown_barrier(**{output_col: document}))
    )


def _pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator so predicate pushdown cannot duplicate their expressions."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


class _RawNumber(str):
    """A JSON number literal, preserved as its source text."""


def _reject_value(value: object) -> None:
    raise ValueError(value)


def _normalize_document(text: str | None, schema: StructType) -> str | None:
    """Return the document with only the schema's fields and types, or None if it is malformed."""
    if text is None:
        return None
    try:
        value = json.loads(
            text,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_value,
        )
        return None if value is None else json.dumps(_coerce_to_type(value, schema))
    except (ValueError, RecursionError):
        return None


def _coerce_to_type(value: object, data_type: DataType) -> object:
    match data_type, value:
        case _, None:
            return None
        case StructType(), dict():
            return {
                field.name: _coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType(), list():
            return [_coerce_to_type(entry, data_type.elementType) for entry in value]
        case StringType(), _:
            return value if type(value) is str else _to_json(value)
        case LongType(), _RawNumber() if -(2**63) <= int(value) < 2**63:
            return int(value)
    return _reject_value(value)


def _to_json(value: object) -> str:
    match value:
        case _RawNumber():
            return value
        case list():
            return f"[{','.join(map(_to_json, value))}]"
        case dict():
            members = (
                f"{_to_json(name)}:{_to_json(entry)}" for name, entry in value.items()
            )
            return f"{{{','.join(members)}}}"
    return json.dumps(value, ensure_ascii=False)
