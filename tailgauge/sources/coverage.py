"""Approximate distinct counts of pairs, desks and holdings in the raw position feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import parse_iso_date, month_label

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct pairs, desks and holdings per day, per month and overall."""
    return estimate_coverage(open_datasets(spark, data_dir).position_lines)


def estimate_coverage(lines: DataFrame) -> DataFrame:
    """Estimate distinct counts in one scan by building daily HyperLogLog sketches and merging them per period."""
    pair = F.col("currency_pair")
    desk = F.col("desk")
    day = F.col("day")
    # Hash first, both to combine two columns into one key and because sketches ignore empty strings.
    key_hashes = {
        "pairs": F.when(pair.isNotNull(), F.xxhash64(pair)),
        "desks": F.when(desk.isNotNull(), F.xxhash64(desk)),
        "holdings": F.when(pair.isNotNull() & desk.isNotNull(), F.xxhash64(pair, desk)),
    }
    sketches = (F.hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in key_hashes)
    return (
        lines.withColumns({"day": parse_iso_date(F.col("date")), **key_hashes})
        .groupBy(day)
        .agg(F.count("*").alias("line_count"), *sketches)
        .where(day.isNotNull())
        .withColumn(
            "period",
            F.explode(F.array(day.cast("string"), month_label(day), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(_estimate_sketch_union(name).alias(name) for name in key_hashes)
        )
    )


def _estimate_sketch_union(sketch_col: str) -> Column:
    # Union the sketch with itself so that the estimate doesn't depend on input order.
    merged_sketch = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
