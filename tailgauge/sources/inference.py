"""Schema inference for each feed, based on every record rather than a sample."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.json_values import as_list, as_object, json_type
from tailgauge.session import scoped_settings
from tailgauge.sources import records
from tailgauge.sources.feeds import read_landed_files, union_feeds
from tailgauge.storage.scratch import materialize
from tailgauge.storage.warehouse import open_tables

LEVELS_PER_PASS = 3
FILE_COLUMNS = ["feed", "file_path", "modified_at"]


def feed_schema_inference(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store every JSON path and type in the landed files, with counts and first and last seen timestamps."""
    schema_table = open_tables(spark, warehouse).table("feed_schemas")
    with scoped_settings(spark, records.JSON_SETTINGS):
        schema_table.replace(
            _summarise(count_values(union_feeds(*read_landed_files(spark, data_dir))))
        )
    return schema_table.read()


def count_values(files: DataFrame) -> DataFrame:
    """Count the values in each file (feed, file_path, modified_at, body) by JSON path and type, as `copies`.

    During traversal, each row holds either an unvisited `value` or a resolved `json_type`. One pass covers the
    feeds' usual nesting depth. Only deeper values go through further passes, until none remain.
    """
    json_strings = F.when(F.col("feed") == "rates", F.array("body")).otherwise(
        F.split("body", "\n")
    )
    nodes = records.with_json_fields(
        files.withColumn("body", F.explode(json_strings))
    ).select(
        *FILE_COLUMNS,
        F.lit(None).cast("string").alias("json_type"),
        F.explode_outer("fields").alias("path", "value"),
    )
    nodes = nodes.where(F.col("path").isNotNull())
    partial_counts = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes = _expand_json_level(nodes)
        counts = materialize(
            nodes.groupBy(*FILE_COLUMNS, "path", "json_type").agg(
                F.count("*").alias("copies")
            )
        )
        partial_counts.append(counts.where(F.isnotnull("json_type")))
        if counts.where(F.isnull("json_type")).isEmpty():
            return reduce(DataFrame.unionByName, partial_counts)
        nodes = materialize(nodes.where(F.isnull("json_type")))


def _expand_json_level(nodes: DataFrame) -> DataFrame:
    """Replace each row's value with its JSON type, and add a row for each child field or array element."""
    path = F.col("path")
    value = F.col("value")
    value_type = F.col("found")
    null_type = F.lit(None).cast("string")
    null_value = F.lit(None).cast("variant")

    def build_node(node_path: Column, node_type: Column, node_value: Column) -> Column:
        return F.struct(
            node_path.alias("path"),
            node_type.alias("json_type"),
            node_value.alias("value"),
        )

    def build_field_node(entry: Column) -> Column:
        return build_node(
            F.concat(path, F.lit("."), entry["key"]), null_type, entry["value"]
        )

    def build_element_node(element: Column) -> Column:
        return build_node(F.concat(path, F.lit("[]")), null_type, element)

    children = (
        F.when(
            value_type == "object",
            F.transform(F.map_entries(as_object(value)), build_field_node),
        )
        .when(value_type == "array", F.transform(as_list(value), build_element_node))
        .otherwise(F.array())
    )
    parent = build_node(path, F.coalesce("json_type", value_type), null_value)
    expanded_nodes = F.concat(F.array(parent), children)
    return nodes.withColumn("found", json_type(value)).select(
        *FILE_COLUMNS, F.inline(expanded_nodes)
    )


def _summarise(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed", "path", "json_type").agg(
        F.sum("copies").alias("value_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
