"""Parsing of landed files (file_path, modified_at, body) into typed records.

Parsing is permissive: a mistyped field becomes null, and a record that isn't a JSON object has all its fields set to
null. Neither affects other data or fails the load. All functions support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.json_values import (
    as_list,
    as_number,
    as_object,
    as_text,
    as_whole_number,
)

# Session settings for JSON parsing. For duplicate keys, the last value is used instead of rejecting the record.
# Splits are kept small because JSON compresses so well that a single split can be expensive to parse.
JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.files.maxPartitionBytes": "32m",
}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Maps each declared field to the parser for its type.
FieldParsers = Mapping[str, Callable[[Column], Column]]

DOCUMENT_FIELDS: FieldParsers = {"ticker": as_text, "results": as_list}
BAR_FIELDS: FieldParsers = {
    "t": as_whole_number,
    "o": as_number,
    "c": as_number,
    "h": as_number,
    "l": as_number,
    "n": as_whole_number,
    "v": as_number,
    "vw": as_number,
}
POSITION_FIELDS: FieldParsers = {
    "date": as_text,
    "currency_pair": as_text,
    "desk": as_text,
    "direction": as_text,
    "position_size": as_number,
    "generated_at": as_text,
}


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per line, with the line as `body` and a 1-based `line_number`."""
    lines = F.posexplode(F.split(_strip_bom("body"), "\n")).alias("line_number", "body")
    return files.select("file_path", "modified_at", lines).withColumn(
        "line_number", F.col("line_number") + 1
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces, tabs and carriage returns."""
    return lines.where(F.col("body").rlike(r"[^ \t\r]"))


def with_json_fields(df: DataFrame) -> DataFrame:
    """Parse `body` into `fields`, a map of name to VARIANT that is null unless `body` is exactly one JSON object.

    Spark's parser also rejects records with over 1,000 nesting levels, a key over 50,000 characters or a string over
    20 million characters. Such records are treated as malformed and rescued in full.
    """
    # Spark's parser ignores content after the first value. Wrap the body in an array ending in a sentinel to detect it.
    sentinel = F.xxhash64("body")
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["),
            _strip_bom("body"),
            F.lit(","),
            sentinel.cast("string"),
            F.lit("]"),
        )
    )
    is_single_value = F.try_variant_get("_listed", "$[1]", "bigint") == sentinel
    fields = F.when(
        is_single_value, F.try_variant_get("_listed", "$[0]", "map<string,variant>")
    )
    # Exploding a single-element array prevents Spark from re-parsing the JSON for each downstream filter.
    return df.withColumn("_listed", F.explode(F.array(wrapped))).select(
        *df.columns, fields.alias("fields")
    )


def rate_documents(files: DataFrame) -> DataFrame:
    """Parse each file into exactly one typed rate document, even if the file is malformed."""

    def parse_bar(bar: Column) -> Column:
        return F.when(bar.isNotNull(), F.struct(*_parse_fields(bar, BAR_FIELDS)))

    return (
        with_json_fields(files)
        .select(
            "file_path", "modified_at", *_parse_fields(F.col("fields"), DOCUMENT_FIELDS)
        )
        .select(
            F.col("file_path").alias("source_file"),
            "ticker",
            F.transform(F.transform("results", as_object), parse_bar).alias("results"),
            F.col("modified_at").alias("ingestion_time"),
        )
    )


def position_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a typed position, dropping the producer's `generated_at` timestamp."""
    return (
        with_json_fields(drop_blank_lines(lines))
        .select(
            *_parse_fields(F.col("fields"), POSITION_FIELDS),
            file_name("file_path").alias("source_file"),
            F.col("modified_at").alias("ingestion_time"),
            "file_path",
        )
        .drop("generated_at")
    )


def file_name(path: Column | str) -> Column:
    """Return the basename of a path."""
    return F.substring_index(path, "/", -1)


def _strip_bom(column: str) -> Column:
    return F.when(
        F.col(column).startswith(BYTE_ORDER_MARK), F.substr(column, F.lit(2))
    ).otherwise(F.col(column))


def _parse_fields(fields: Column, parsers: FieldParsers) -> list[Column]:
    return [parse(fields[name]).alias(name) for name, parse in parsers.items()]
