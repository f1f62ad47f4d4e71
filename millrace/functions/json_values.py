"""Type-checked access to the fields of untrusted JSON documents.

``from_json`` with a plain schema coerces the number 5 to the string "5", accepts single quotes and
ignores trailing content. This module parses fields as variants instead, and each reader returns
null unless the value has the expected JSON type.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from millrace.functions import ColumnOrName, let

Reader = Callable[[Column], Column]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate keys in variants. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(body: ColumnOrName, fields: Sequence[str]) -> Column:
    """A struct with one variant per field, or null unless ``body`` is exactly one JSON object.

    Of a repeated key the last value counts. For that to hold inside the fields too, call
    ``allow_repeated_keys`` first, as ``decode_documents`` does.
    """
    # Wrap the body in an array that ends with its checksum as a sentinel. Trailing content
    # either makes the array malformed or shifts the sentinel away from index 1.
    checksum = xxhash64(body)
    wrapped = concat(
        lit('{"items":['), body, lit(',{"_end":"'), checksum.cast("string"), lit('"}]}')
    )
    fields_ddl = "".join(f"`{name}`: variant, " for name in fields)
    schema = f"items array<struct<{fields_ddl}_end: string>>, damaged string"

    def extract_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["items"], 1)["_end"] == checksum.cast("string")
        return when(has_sentinel & parsed["damaged"].isNull(), get(parsed["items"], 0))

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_if_valid)


def json_text(value: Column) -> Column:
    """Read a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Read a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Read any JSON number. An integer ``data_type`` truncates the fractional part."""
    is_number = substring(schema_of_variant(value), 1, 7).isin(
        "BIGINT", "DOUBLE", "DECIMAL"
    )
    return when(is_number, value.try_cast(data_type))


def json_integer(value: Column, data_type: str = "int") -> Column:
    """Read a JSON number that has no fraction or exponent and fits ``data_type``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def json_member(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or null for a non-object or a missing field."""
    return try_variant_get(value, f"$['{name}']", "variant")


def json_list(item_reader: Reader) -> Reader:
    """Build a reader for a JSON array. Elements of the wrong type become null in place."""
    return lambda value: transform(
        value.try_cast("array<variant>"), lambda x: item_reader(x)
    )


def json_struct(**readers: Reader) -> Reader:
    """Build a reader for a nested JSON object."""

    def read(value: Column) -> Column:
        fields = [
            reader(json_member(value, name)).alias(name)
            for name, reader in readers.items()
        ]
        return when(schema_of_variant(value).startswith("OBJECT"), struct(*fields))

    return read


def is_absent(value: Column) -> Column:
    """Return true if the field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_truthy(value: Column) -> Column:
    """Return false for a missing field, null, false, zero, or an empty string, array or object."""
    is_falsy = to_json(value).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )
    return coalesce(~is_falsy, lit(False))
