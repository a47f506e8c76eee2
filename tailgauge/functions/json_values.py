"""Strictly typed accessors for parsed JSON.

Spark's JSON reader coerces types: it reads the number 5 into a string field, and one invalid element nulls a whole
array. These accessors take a VARIANT and return its value if it has the expected JSON type, and null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the Spark type names of parsed JSON values to JSON type names.
JSON_TYPES = {
    "DECIMAL": "number",
    "BIGINT": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    type_map = F.create_map(
        *(F.lit(name) for entry in JSON_TYPES.items() for name in entry)
    )
    return type_map[_spark_type(value)]


def as_text(value: Column) -> Column:
    """Extract a JSON string with its escape sequences decoded."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_whole_number(value: Column) -> Column:
    """Extract a JSON number in any notation as a bigint, if it is integral and fits in 64 bits."""
    integer = F.try_variant_get(value, "$", "bigint")
    return F.when(F.schema_of_variant(value) == "BIGINT", integer).when(
        as_number(value) == integer, integer
    )


def as_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    numeric_types = [
        spark_name
        for spark_name, json_name in JSON_TYPES.items()
        if json_name == "number"
    ]
    return F.when(_spark_type(value).isin(numeric_types), value.cast("double"))


def as_list(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """Extract a JSON object as a map keyed by case-sensitive field name."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def to_json_text(value: Column, raw_json: Column) -> Column:
    """Serialize a value parsed from `raw_json` back to a JSON string.

    Spark serializes a number that overflows a double as the string "Infinity". It is converted back to a number,
    unless it is nested in an array or object and `raw_json` itself contains that word.
    """
    is_safe_to_replace = (_spark_type(value) == "DOUBLE") | ~raw_json.contains(
        "Infinity"
    )
    json_str = F.to_json(value)
    return F.when(
        is_safe_to_replace, F.regexp_replace(json_str, '"(-?)Infinity"', r"$1\1e999")
    ).otherwise(json_str)


def _spark_type(value: Column) -> Column:
    """Return the variant's Spark type name without nested types or precision."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
