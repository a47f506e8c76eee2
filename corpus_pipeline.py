"""Pipeline that turns raw documents into training tokens.

The stages remove toxic documents, near duplicates and benchmark contamination, redact secrets, and tokenize the
remaining text. Each takes (spark, docs, sf_dir), where `sf_dir` contains the training labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.llm.bpe.coding import encode_and_decode
from tailgauge.llm.decontamination import drop_contaminated
from tailgauge.llm.jaccard.join import drop_near_duplicates
from tailgauge.llm.jaccard.shingles import SimilarityConfig
from tailgauge.llm.queries import TOXICITY, load_standard_vocabulary
from tailgauge.llm.secret_scan import redact_secrets
from tailgauge.llm.tables import read_table, text_or_empty
from tailgauge.llm.toxicity import fit_toxicity, predict_toxicity
from tailgauge.storage.scratch import materialize

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the `docs` predicted toxic."""
    _set_default_arrow_batch_size(spark)
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), TOXICITY.training_labels(spark, sf_dir)
    )
    return docs.where(predict_toxicity(text_or_empty(), model) < TOXICITY.threshold)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in `text` and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips`, which is true if decoding the ids reproduces the text."""
    _set_default_arrow_batch_size(spark)
    tokenized_df = encode_and_decode(docs, load_standard_vocabulary())
    return tokenized_df.withColumn(
        "round_trips", F.col("decoded") == text_or_empty()
    ).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared scratch space.

    Null and empty texts pass through with no tokens, nulls in other columns have no effect, and repeated rows are
    treated as duplicates. Extra columns are preserved unless a stage overwrites them. Empty input yields no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's 64 MB default, since a task holds several off-heap copies of a batch.

    An explicitly configured size takes precedence. The setting is not restored because stages are evaluated lazily.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
