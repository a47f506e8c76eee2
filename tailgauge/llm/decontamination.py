"""Detect benchmark contamination in training documents, including edited or reworded items.

Pairs of nearby words in each item are indexed as seeds. Passages with enough seed hits to be a possible leak are
joined to the item and scored by word-level Smith-Waterman alignment. The result is equivalent to aligning every
item with every document. Matching ignores case and punctuation.
The full corpus is only scanned; just the documents with a candidate passage are shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.llm.batches import distinct, map_texts, run_offsets
from tailgauge.llm.seeds import GAP, MATCH, MISMATCH, REACH, STRETCHES, SeedIndex
from tailgauge.llm.selection import row_key, split_by_bloom_filter, with_texts
from tailgauge.llm.tables import text_or_empty
from tailgauge.llm.words import tokenize_alphanumeric
from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize, materialize_with_metric

ITEMS_PER_ROW = 256
# Larger benchmarks are sharded across several indexes, with one corpus scan per shard.
WORDS_PER_INDEX = 1 << 19
ROUNDING = 1e-9


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a benchmark leak.

    A passage leaks an item if its alignment score reaches `min_similarity` times that of an exact copy, or the score
    of `min_words` consecutive matches. A copy with a third of its words replaced just meets the default similarity.
    Items shorter than `min_item_words` words are indistinguishable from ordinary text and never match.
    """

    min_similarity: float = 0.5
    min_words: int = 13
    min_item_words: int = 3

    def least_scores(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score that counts as a leak for each item length, in words."""
        return np.ceil(
            MATCH * np.minimum(self.min_similarity * lengths, self.min_words) - ROUNDING
        ).astype(np.int64)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best alignment (row_key, item_id, score, similarity, start, end) per document and leaked item.

    Expects documents (doc_id, text) and benchmark items (item_id, text). `start` and `end` (exclusive) are code point
    offsets into the full document text. Ties go to the passage that ends first.
    """
    items, n_words = materialize_with_metric(
        benchmark.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "words": _word_hashes(F.col("text")),
            }
        ),
        F.sum(F.size("words")),
    )
    n_shards = math.ceil((n_words or 1) / WORDS_PER_INDEX)
    eligible_items = items.where(F.size("words") >= rule.min_item_words)
    shards = (
        eligible_items.where(F.pmod(F.xxhash64("item"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    passages = reduce(
        DataFrame.union,
        (_find_candidate_passages(documents, shard, rule) for shard in shards),
    )
    item_rank = F.row_number().over(Window.partitionBy("row_key").orderBy("item"))
    candidates_by_document = materialize(
        salted_left_join(passages, items.drop("text"), "item", ["row_key"])
        .withColumn("lot", F.floor(item_rank / ITEMS_PER_ROW))
        .groupBy("row_key", "lot")
        .agg(F.collect_list(F.struct("item_id", "words", "stretches")).alias("items"))
    )
    alignments = _align_passages(
        F.col("text"), F.col("items.words"), F.col("items.stretches")
    )
    return (
        with_texts(candidates_by_document, documents)
        .select(
            "row_key",
            F.inline(
                F.arrays_zip(
                    F.col("items.item_id").alias("item_id"), alignments.alias("best")
                )
            ),
        )
        .select("row_key", "item_id", "best.*")
        .where(
            (F.col("similarity") >= rule.min_similarity)
            | (F.col("score") >= MATCH * rule.min_words)
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row (doc_id, contaminated, n_items, item_id, similarity, start, end) per document.

    The last four columns describe the most similar leak, with ties broken by the lowest item id. Clean documents get
    a similarity of 0 and nulls. Null or empty texts and items too short for the rule never match. Duplicate items
    count once. Duplicate rows and rows with null or duplicate ids are each evaluated on their own text. Other columns
    are ignored, and either input may be empty.
    """
    leak = F.struct("item_id", "similarity", "start", "end")
    top_leaks = (
        find_leaks(documents, benchmark, rule)
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(leak, F.struct(-F.col("similarity"), leak)).alias("leak"),
        )
    )
    return (
        documents.select(row_key().alias("row_key"))
        .join(top_leaks, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.isnotnull("leak").alias("contaminated"),
            "n_items",
            "leak.*",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    leak_keys = materialize(
        find_leaks(documents, benchmark, rule).select("row_key").distinct()
    )
    candidates, clean = split_by_bloom_filter(documents, row_key(), leak_keys)
    return clean.union(
        candidates.join(leak_keys, row_key() == leak_keys["row_key"], "left_anti")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its first and last word indices in the passage.

    The DP matrix is filled one row per item word. Each cell packs its score into the upper 32 bits and the alignment's
    start index into the lower 32, so no traceback is needed. Gaps within a row are computed with a running maximum.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    row = initial_row
    best = initial_row
    gap_costs = -GAP * scale * initial_row
    for word in item:
        next_row = initial_row.copy()
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        next_row[1:] = np.maximum(
            initial_row[1:], np.maximum(diagonal, row[1:] + GAP * scale)
        )
        row = np.maximum.accumulate(next_row + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int((best // scale).argmax())
    return *divmod(int(best[end]), scale), end - 1


def _find_candidate_passages(
    documents: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Materialize one row (row_key, item, stretches) per candidate document-item pair."""
    ids, words = (
        column.combine_chunks()
        for column in items.select("item", "words").toArrow().columns
    )
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    index = SeedIndex(
        ids.to_numpy(),
        words.flatten().to_numpy().view(np.uint64),
        lengths,
        rule.least_scores(lengths),
    )
    index_bc = documents.sparkSession.sparkContext.broadcast(index)
    hits = map_texts(
        text_or_empty(),
        lambda texts: index_bc.value.stretches(tokenize_alphanumeric(texts)),
        STRETCHES,
    )
    passages = materialize(
        documents.select(row_key().alias("row_key"), "text")
        .select("row_key", F.inline(hits))
        .groupBy("row_key", "item")
        .agg(F.collect_set("stretch").alias("stretches"))
    )
    index_bc.destroy()
    return passages


def _word_hashes(text: Column) -> Column:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        return pa.ListArray.from_arrays(words.bounds, words.hashes().view(np.int64))

    return map_texts(text, hash_words, "array<long>")


def _align_passages(text: Column, items: Column, segments: Column) -> Column:
    fields = {
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }

    @F.arrow_udf(
        "array<struct<score: long, similarity: double, start: long, end: long>>"
    )
    def align(texts: pa.Array, items: pa.Array, segments: pa.Array) -> pa.Array:
        rows = (
            _align_document(texts[row : row + 1], items[row], segments[row])
            for row in range(len(texts))
        )
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return align(text, items, segments)


def _align_document(
    text: pa.Array, items: pa.ListScalar, segments: pa.ListScalar
) -> list[tuple]:
    """Align each item with the words within `REACH` segments of its seed hits. A segment is as long as the item."""
    words = tokenize_alphanumeric(text)
    hashes = words.hashes().view(np.int64)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    def align_item(item: np.ndarray, hits: np.ndarray) -> tuple:
        segment_ids = distinct(
            np.maximum(hits[:, None] + np.arange(-REACH, REACH + 1), 0).ravel()
        )
        alignments = []
        for run_start, run_end in pairwise(
            run_offsets(segment_ids - np.arange(len(segment_ids)))
        ):
            offset = segment_ids[run_start] * len(item)
            score, first, last = smith_waterman(
                item, hashes[offset : (segment_ids[run_end - 1] + 1) * len(item)]
            )
            alignments.append((score, offset + first, offset + last))
        score, first, last = max(alignments, key=lambda alignment: alignment[0])
        span = np.array([words.starts[first], words.starts[last] + words.lengths[last]])
        return (
            score,
            score / (MATCH * len(item)),
            *(span - continuation_bytes.searchsorted(span)),
        )

    return [
        align_item(item.values.to_numpy(), hits.values.to_numpy())
        for item, hits in zip(items, segments)
    ]
