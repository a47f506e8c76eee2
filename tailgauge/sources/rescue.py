"""Rescue of data that doesn't match the declared schemas, so that schema drift causes no data loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.json_values import to_json_text, as_list, as_object, json_type
from tailgauge.session import scoped_settings
from tailgauge.sources import records
from tailgauge.sources.feeds import read_landed_files, union_feeds
from tailgauge.storage.warehouse import open_tables

MALFORMED = "malformed"
MISTYPED = "mistyped"
UNKNOWN = "unknown"
WHOLE_RECORD, ANY_BAR = "$", "results[]"


def feed_field_rescue(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store the unknown fields, mistyped values and malformed records from both feeds' landed files."""
    rescued_table = open_tables(spark, warehouse).table("rescued_data")
    with scoped_settings(spark, records.JSON_SETTINGS):
        rescued_table.replace(
            rescue_files(union_feeds(*read_landed_files(spark, data_dir))).drop(
                "path", "json_type"
            )
        )
    return rescued_table.read()


def rescue_files(files: DataFrame) -> DataFrame:
    """Return the schema violations in both feeds' files. `path` is `field` without the array index."""
    is_rates = F.col("feed") == "rates"
    return rescue_rate_files(files.where(is_rates)).union(
        rescue_position_files(files.where(~is_rates))
    )


def rescue_rate_files(files: DataFrame) -> DataFrame:
    """Return one row per schema violation in a rate document or one of its bars."""

    def check_bar(bar: Column, index: Column) -> Column:
        bar_field = F.concat(F.lit("results["), index.cast("string"), F.lit("]"))
        type_check = _build_check_result(
            bar_field, F.lit(ANY_BAR), F.when(~F.is_variant_null(bar), MISTYPED), bar
        )
        return F.coalesce(
            _check_fields(as_object(bar), records.BAR_FIELDS, inside=bar_field),
            F.array(type_check),
        )

    fields = F.col("fields")
    bar_checks = F.coalesce(
        F.flatten(F.transform(as_list(fields["results"]), check_bar)), F.array()
    )
    documents = records.with_json_fields(files.withColumn("line_number", F.lit(1)))
    return _extract_findings(
        "rates",
        documents,
        F.concat(_check_fields(fields, records.DOCUMENT_FIELDS), bar_checks),
    )


def rescue_position_files(files: DataFrame) -> DataFrame:
    """Return one row per schema violation in a position line."""
    lines = records.with_json_fields(
        records.drop_blank_lines(records.split_lines(files))
    )
    return _extract_findings(
        "positions", lines, _check_fields(F.col("fields"), records.POSITION_FIELDS)
    )


def _build_check_result(
    field: Column, path: Column, reason: Column, value: Column
) -> Column:
    """Build the check result struct for one value. `reason` is null if the value is valid."""
    return F.struct(
        field.alias("field"),
        path.alias("path"),
        reason.alias("reason"),
        value.alias("value"),
    )


def _check_fields(
    fields: Column, parsers: records.FieldParsers, inside: Column | None = None
) -> Column:
    """Return a check result for each field of an object. A non-null value that parses to null is mistyped."""

    def check_field(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        reason = F.when(~name.isin(*parsers), UNKNOWN).when(
            F.is_variant_null(value), None
        )
        for declared_name, parse in parsers.items():
            reason = reason.when(
                (name == declared_name) & parse(value).isNull(), MISTYPED
            )
        if inside is None:
            return _build_check_result(name, name, reason, value)
        return _build_check_result(
            F.concat_ws(".", inside, name),
            F.concat(F.lit(f"{ANY_BAR}."), name),
            reason,
            value,
        )

    return F.transform(F.map_entries(fields), check_field)


def _extract_findings(feed: str, parsed_df: DataFrame, checks: Column) -> DataFrame:
    def to_finding(check: Column) -> Column:
        value = check["value"]
        return check.withField(
            "raw_value", to_json_text(value, F.col("body"))
        ).withField("value", json_type(value))

    root_path = F.lit(WHOLE_RECORD)
    reason = F.lit(MALFORMED)
    malformed = _build_check_result(root_path, root_path, reason, reason).withField(
        "raw_value", F.col("body")
    )
    failed_checks = F.transform(
        F.filter(checks, lambda check: check["reason"].isNotNull()), to_finding
    )
    findings = F.inline(
        F.when(F.col("fields").isNull(), F.array(malformed)).otherwise(failed_checks)
    )
    return parsed_df.select(
        F.lit(feed).alias("feed"), "file_path", "line_number", findings
    ).select(
        "feed",
        "file_path",
        "line_number",
        "field",
        "reason",
        "raw_value",
        "path",
        F.col("value").alias("json_type"),
    )
