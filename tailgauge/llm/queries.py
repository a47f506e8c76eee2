"""Jobs that run each operator on a directory of corpus tables and return a compact report."""

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.llm.bpe.coding import encode_and_decode
from tailgauge.llm.bpe.vocabulary import Vocabulary
from tailgauge.llm.chat import (
    format_conversations,
    parse_turns,
    extract_loss_span_texts,
)
from tailgauge.llm.decontamination import flag_contaminated
from tailgauge.llm.embedding_dedup import embedding_near_duplicates
from tailgauge.llm.jaccard.join import jaccard_join
from tailgauge.llm.jaccard.shingles import SimilarityConfig
from tailgauge.llm.pages.extraction import extract_main_text, fit_block_classifier
from tailgauge.llm.quality import fit_quality, score_quality
from tailgauge.llm.secret_scan import ENTROPY_KIND, RULES, scan_secrets
from tailgauge.llm.sharding import ShardTree, assign_shards, shard_for_key
from tailgauge.llm.tables import read_table, text_or_empty
from tailgauge.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"


class EvaluationConfig(NamedTuple):
    """The label column, held-out fold and decision threshold used to evaluate a classifier."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row's doc_id is in the held-out fold."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
            == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return (doc_id, label) for the training folds."""
        labels = read_table(spark, data_dir, "labels")
        return labels.where(~self.is_held_out()).select(
            "doc_id", F.col(self.label).alias("label")
        )

    def report(self, scored: DataFrame) -> DataFrame:
        """Return each document's held-out flag, score and prediction."""
        predicted = (F.col("score") >= self.threshold).cast("int")
        return scored.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


TOXICITY = EvaluationConfig("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY = EvaluationConfig("quality", folds=5, held_out_fold=0, threshold=0.3)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity >= 0.9 on 3-word shingles, and return each one's component and links."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or fuzzy match of a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the formatted output."""
    parsed = format_conversations(turns).select(
        "conv_id",
        "formatted",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_loss_span_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts per rule, a hash of the rule spans, and all rule and entropy spans.

    A rule span covers the full regex match, so an assignment's span starts at the key name.
    """
    kinds = F.lit([*(rule.kind for rule in RULES), ENTROPY_KIND])

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_match_span(span: Column) -> Column:
        sort_keys = span["match_start"].alias("start"), F.array_position(
            kinds, span["kind"]
        ).alias("order")
        return F.struct(
            *sort_keys, span["kind"].alias("kind"), span["end"].alias("end")
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_match_span))
        formatted = F.transform(
            matches,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(F.array_distinct(formatted), ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(score_toxicity(documents, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on four fifths of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    network = fit_quality(documents, QUALITY.training_labels(spark, data_dir))
    return QUALITY.report(score_quality(documents, network))


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def hash_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard documents by id over 2 regions x 2 racks x 2 shards, and also report assignments with a ninth shard."""
    tree = ShardTree.regular(regions=2, racks_per_region=2, shards_per_rack=2)
    document_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(document_stats, tree).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), tree.grown())
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93, and keep one per connected component."""
    return embedding_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_and_decode(
        documents, load_standard_vocabulary(tokenizer_dir), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
