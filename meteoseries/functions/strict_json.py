"""Strict JSON parsing, and accessors that never coerce between JSON types.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array and followed by a sentinel: the input's own hash, which the input can't forge.

Documents are `VARIANT` columns. Every accessor returns null if the path is missing or the value
has a different type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}


def _with_parsed(df: DataFrame, parsed: Column, sentinel: Column) -> DataFrame:
    """Add `_parsed` and `_seal` via a generator, which blocks predicate pushdown so the JSON is parsed only once."""
    return df.select(
        "*",
        F.inline(F.array(F.struct(parsed.alias("_parsed"), sentinel.alias("_seal")))),
    )


def with_json_document(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless the input is exactly one JSON value.

    Duplicate keys resolve to the last value. As a side effect, this enables the session setting that allows them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.format_string(",%d]", sentinel))
    document = F.when(
        F.try_variant_get("_parsed", "$[1]", "bigint") == F.col("_seal"),
        get_json_value("_parsed", "$[0]"),
    )
    return (
        _with_parsed(df, F.try_parse_json(wrapped), sentinel)
        .withColumn(output_col, document)
        .drop("_parsed", "_seal")
    )


def with_json_struct(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into the struct column `output_col` using the DDL `schema`, ignoring other keys.

    The result is null unless the input is exactly one JSON object that conforms to the schema. When
    most rows conform, this is several times faster than `with_json_document`.
    """
    sentinel = F.xxhash64(text)
    # Put a sentinel at both ends, or the input could close the array and start another under the same key.
    sentinel_json = F.format_string('{"_seal":%d}', sentinel)
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{schema}, _seal bigint>>, unfit string",
        _STRICT_JSON_OPTIONS,
    )
    leading, value, trailing = (F.get("_parsed.items", index) for index in range(3))
    sentinels_match = (leading["_seal"] == F.col("_seal")) & (
        trailing["_seal"] == F.col("_seal")
    )
    record = F.when(
        sentinels_match & F.col("_parsed.unfit").isNull(), value.dropFields("_seal")
    )
    return (
        _with_parsed(df, parsed, sentinel)
        .withColumn(output_col, record)
        .drop("_parsed", "_seal")
    )


def get_json_value(document: Column | str, path: str) -> Column:
    """Extract a value of any type, including JSON null."""
    return F.try_variant_get(document, path, "variant")


def is_object(document: Column | str, path: str = "$") -> Column:
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def get_json_map(document: Column | str, path: str = "$") -> Column:
    """Extract a JSON object as a map from key to variant."""
    return F.try_variant_get(document, path, "map<string,variant>")


def get_json_array(document: Column | str, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(document, path, "array<variant>")


def get_json_array_length(document: Column | str, path: str = "$") -> Column:
    """Return the length of a JSON array. Elements are cast to empty structs to avoid copying them."""
    return F.array_size(F.try_variant_get(document, path, "array<struct<>>"))


def text_at(document: Column | str, path: str = "$") -> Column:
    """Extract an unescaped JSON string. Any value casts to string, but only a JSON string casts to binary."""
    return F.try_variant_get(document, path, "binary").cast("string")


def integer_at(document: Column | str, path: str) -> Column:
    """Extract a JSON number written without a fraction or exponent."""
    value = get_json_value(document, path)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def numbers_at(document: Column | str, path: str) -> Column:
    """Extract a JSON array as an array of doubles, with null for non-numeric elements."""

    def to_double(element: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(element).isin("STRING", "BOOLEAN"),
            element.try_cast("double"),
        )

    return F.transform(get_json_array(document, path), to_double)


def get_json_struct_array(
    document: Column | str, field_names: Sequence[str], path: str = "$"
) -> Column:
    """Extract a JSON array as an array of structs with string fields, with null for non-object elements."""

    def array_schema(field_type: str) -> str:
        fields = ", ".join(f"{name} {field_type}" for name in field_names)
        return f"array<struct<{fields}>>"

    return F.try_variant_get(document, path, array_schema("binary")).cast(
        array_schema("string")
    )


def as_json(value: Column) -> Column:
    """Serialize a value as compact JSON. `to_json` alone would turn the number 1.0 into 1."""
    needs_decimal_suffix = (
        F.schema_of_variant(value).rlike(r"^DECIMAL\(\d+,0\)")
        & value.try_cast("bigint").isNotNull()
    )
    return F.concat(F.to_json(value), F.when(needs_decimal_suffix, ".0").otherwise(""))


def is_truthy(document: Column | str, path: str) -> Column:
    """Return true unless the value is missing, null, false, zero, or an empty string, array or object."""
    serialized = F.to_json(get_json_value(document, path))
    return F.coalesce(
        ~serialized.isin("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"),
        F.lit(False),
    )
