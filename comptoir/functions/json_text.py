"""Message key encoding, JSON serialization and strict JSON parsing.

``from_json`` is too permissive for untrusted messages: it ignores trailing text, coerces numbers
to strings, and parses the string ``"12,50"`` as the decimal 1250. Strict parsing takes two steps:
:func:`parse_json_object` preserves the JSON type of string and decimal fields, then ``try_cast``
converts to the declared types and :func:`matches_declared_types` detects type mismatches.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from comptoir.functions import ColumnOrName, as_column

# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def message_key(value: ColumnOrName) -> Column:
    """Encode a value as a UTF-8 message key. Null or empty values produce a null key."""
    return F.nullif(as_column(value).cast("string"), F.lit("")).cast("binary")


def to_json_bytes(record: Column) -> Column:
    """Serialize a struct as UTF-8 JSON, including null fields."""
    return F.to_json(record, LOSSLESS_JSON).cast("binary")


def try_decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(value).cast("string"))


def _with_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variants(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variants(data_type.elementType))
    return (
        VariantType() if isinstance(data_type, StringType | DecimalType) else data_type
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a string containing exactly one JSON object. Return null for any other input.

    Strings and decimals are returned as variants. A type mismatch in any other field yields null.

    The input is parsed as the first element of an array, followed by a sentinel holding the input's
    hash. The sentinel is the second element only if the input was one complete value. It reuses
    one of the schema's long fields to avoid reserving an extra field name.
    """
    sentinel = F.xxhash64(text)
    field = next(f.name for f in schema if f.dataType == LongType())
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{field}":'), sentinel, F.lit("}]}")
    )
    item_schema = _with_variants(schema)
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("unparsed", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["unparsed"].isNull() & (
            F.get(parsed["items"], 1)[field] == sentinel
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    # Bind the result to a lambda variable via a one-element array to parse the JSON only once.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STANDARD_JSON)), unwrap
    )[0]


def matches_declared_types(
    parsed: Column, typed: Column, data_type: DataType
) -> Column:
    """Recursively check that a value from :func:`parse_json_object` is null or of ``data_type``.

    ``typed`` is the same value after ``try_cast(data_type)``.
    """
    if isinstance(data_type, StructType):
        checks = (
            matches_declared_types(parsed[f.name], typed[f.name], f.dataType)
            for f in data_type
        )
        is_valid = reduce(and_, checks)
    elif isinstance(data_type, ArrayType):
        checks = F.zip_with(
            parsed,
            typed,
            lambda a, b: matches_declared_types(a, b, data_type.elementType),
        )
        is_valid = ~F.array_contains(checks, False)
    elif isinstance(data_type, StringType):
        is_valid = F.schema_of_variant(parsed).isin("STRING", "VOID")
    elif isinstance(data_type, DecimalType):
        is_numeric = ~F.schema_of_variant(parsed).isin("STRING", "BOOLEAN")
        is_valid = F.when(typed.isNull(), F.is_variant_null(parsed)).otherwise(
            is_numeric
        )
    else:
        return F.lit(True)
    return parsed.isNull() | is_valid
