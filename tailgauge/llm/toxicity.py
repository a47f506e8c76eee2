"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a naive classifier learns to treat identity terms as toxic. To reduce
this bias, each labelled sentence with an identity term is paired with a counterfactual that substitutes another term,
and training penalises the difference between their logits. The model is a sparse logistic regression on words and
word stems. Weights are constrained to be non-negative, so benign words cannot offset toxic ones.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import (
    lengths_to_offsets,
    map_texts,
    parent_indices,
    run_offsets,
)
from tailgauge.llm.learning import Adam, sample_labelled_documents, sigmoid
from tailgauge.llm.tables import text_or_empty
from tailgauge.llm.words import Words, tokenize_alphanumeric, hash_spans, mix64
from tailgauge.storage.scratch import materialize_with_metric

# Groups of interchangeable identity terms: orientation and gender, sex, religion, ethnicity, and disability.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "straight",
        "heterosexual",
        "transgender",
        "nonbinary",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "chinese",
        "indian",
        "mexican",
        "latino",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "americans",
        "arabs",
        "indians",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

STEM_BYTES = range(4, 9)
# A feature's value is log(1 + its count per RATE_WORDS words), with SMOOTHING_WORDS added to each text's length.
RATE_WORDS, SMOOTHING_WORDS = 200, 120
MIN_LOG_LIKELIHOOD_RATIO = 4.0
# L2 penalty for a feature at the minimum log-likelihood ratio. It scales with the inverse square of the ratio.
L2_PENALTY = 0.3
STEPS, LEARNING_RATE = 400, 0.3
LOOKUP_CELLS = 1 << 18
TERM_FREQUENCIES_TYPE = "array<struct<feature: long, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: sorted feature hashes, their weights, and the bias in log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per feature."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)

    def gradient(self, residuals: np.ndarray, n_features: int) -> np.ndarray:
        """Return the gradient with respect to the weights, `X.T @ residuals`."""
        return np.bincount(self.column, self.value * residuals[self.row], n_features)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    pairing_penalty: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train the classifier on documents (doc_id, text) and labels (doc_id, label), where 1 means toxic.

    Training uses the full text of at most `max_rows` documents (see `sample_labelled_documents`), at most `max_rows`
    counterfactual pairs, and the `max_features` features most associated with toxicity. With no labels, the model
    scores every text 0.5.
    """
    label_counts = F.struct(F.count("*"), F.zeroifnull(F.sum("label")))
    sample, (n_rows, n_toxic) = materialize_with_metric(
        sample_labelled_documents(documents, labels, max_rows), label_counts
    )
    toxic_prior = (n_toxic + 0.5) / (n_rows + 1)
    features, llr_scores = _select_features(sample, max_features)
    l2_penalties = L2_PENALTY * (MIN_LOG_LIKELIHOOD_RATIO / llr_scores) ** 2

    labelled_vectors = (
        sample.select("lot", "label", _vectorise_column("text", features))
        .toArrow()
        .sort_by("lot")
    )
    pairs = (
        counterfactual_pairs(sample, identity_terms)
        .orderBy(F.xxhash64("sentence"))
        .limit(max_rows)
    )
    pair_vectors = pairs.select(
        _vectorise_column("sentence", features), _vectorise_column("swapped", features)
    ).toArrow()
    x_train = _to_sparse_rows(labelled_vectors["text"])
    x_original = _to_sparse_rows(pair_vectors["sentence"])
    x_swapped = _to_sparse_rows(pair_vectors["swapped"])
    y_train = labelled_vectors["label"].to_numpy()

    weights = np.zeros(len(features))
    bias = np.log([toxic_prior / (1 - toxic_prior)])
    optimiser = Adam([weights, bias], LEARNING_RATE, STEPS)
    for _ in range(STEPS):
        residuals = sigmoid(bias + x_train.times(weights)) - y_train
        scaled_logit_diffs = pairing_penalty * (
            x_original.times(weights) - x_swapped.times(weights)
        )
        pairing_gradient = x_original.gradient(
            scaled_logit_diffs, len(weights)
        ) - x_swapped.gradient(scaled_logit_diffs, len(weights))
        optimiser.step(
            [
                x_train.gradient(residuals, len(weights))
                + pairing_gradient
                + l2_penalties * weights,
                residuals.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias.item())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic. The score depends only on the text.

    Null or empty text gets the same score as text with no model features. Duplicate rows and other columns are
    preserved, and empty input is supported. An existing `score` column is overwritten.
    """
    return documents.withColumn("score", predict_toxicity(text_or_empty(), model))


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the toxicity probability for a non-null text column."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                model.bias
                + _vectorise_texts(texts, model.features).times(model.weights)
            )
        )

    return map_texts(text, score_batch, "double")


def counterfactual_pairs(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct lowercased `sentence` containing identity terms with a `swapped` copy that replaces them."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    substitute_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{term}:{' '.join(alternatives)}"
                for term, alternatives in substitutes.items()
            )
        )
    )

    def swap_identity_term(word: Column) -> Column:
        candidates = F.split(F.try_element_at(substitute_map, word), " ")
        return F.coalesce(
            candidates[F.pmod(F.hash("sentence"), F.size(candidates))], word
        )

    return (
        texts.select(F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("sentence"))
        .where(
            F.col("sentence").rlike(
                rf"(?U)\b(?:{'|'.join(map(re.escape, substitutes))})\b"
            )
        )
        .distinct()
        .withColumn(
            "swapped",
            F.array_join(
                F.transform(F.split("sentence", r"(?U)\b"), swap_identity_term), ""
            ),
        )
    )


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word and stem."""
    word_text_idx = parent_indices(words.counts())
    text_indices = [word_text_idx]
    hashes = [mix64(words.hashes())]
    for stem_length in STEM_BYTES:
        eligible_idx = np.flatnonzero(words.lengths >= stem_length)
        text_indices.append(word_text_idx[eligible_idx])
        hashes.append(
            hash_spans(
                words.data,
                words.starts[eligible_idx],
                np.full(len(eligible_idx), stem_length),
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _term_frequencies(texts: pa.Array) -> pa.Array:
    """Return each text's distinct features, weighted by sublinear term frequency: 1 + log2(count)."""
    text_idx, hashes = _hash_features(tokenize_alphanumeric(texts))
    grouped = pa.table({"text": text_idx, "feature": hashes}).group_by(
        ["text", "feature"], use_threads=False
    )
    feature_counts = grouped.aggregate([([], "count_all")]).sort_by("text")
    text_idx, feature, count = (
        feature_counts[name].to_numpy() for name in ("text", "feature", "count_all")
    )
    term_weights = pa.StructArray.from_arrays(
        [feature, 1 + np.log2(count)], ["feature", "weight"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, None, len(texts))), term_weights
    )


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features significantly overrepresented in toxic texts, and their log-likelihood ratios.

    Repeated occurrences count sublinearly, which separates insults from rare words that appear in a few toxic texts
    by chance.
    """
    toxic_weight = F.col("toxic")
    total_weight = F.col("total")
    feature_stats = (
        sample.select(
            "label",
            F.inline(
                map_texts(F.col("text"), _term_frequencies, TERM_FREQUENCIES_TYPE)
            ),
        )
        .groupBy("feature")
        .agg(
            F.sum("label").alias("texts"),
            F.expr("sum(label * weight) AS toxic"),
            F.sum("weight").alias("total"),
        )
    )
    feature_stats, toxic_share = materialize_with_metric(
        feature_stats,
        F.coalesce((F.sum(toxic_weight) + 0.5) / (F.sum(total_weight) + 1), F.lit(0.5)),
    )

    def compute_llr_term(observed: Column, expected_share: float) -> Column:
        return F.zeroifnull(observed * F.ln(observed / (total_weight * expected_share)))

    selected = (
        feature_stats.withColumn(
            "ratio",
            compute_llr_term(toxic_weight, toxic_share)
            + compute_llr_term(total_weight - toxic_weight, 1 - toxic_share),
        )
        .where(
            (F.col("texts") >= 2)
            & (toxic_weight > total_weight * toxic_share)
            & (F.col("ratio") >= MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(F.desc("ratio"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _vectorise_texts(texts: pa.Array, features: np.ndarray) -> SparseRows:
    words = tokenize_alphanumeric(texts)
    text_idx, hashes = _hash_features(words)
    bucket_occupied = np.zeros(LOOKUP_CELLS, bool)
    bucket_occupied[features & (LOOKUP_CELLS - 1)] = True
    candidate_idx = np.flatnonzero(bucket_occupied[hashes & (LOOKUP_CELLS - 1)])
    column = features[:-1].searchsorted(hashes[candidate_idx])
    packed_coords = np.sort(
        (text_idx[candidate_idx] << 32 | column)[
            features[column] == hashes[candidate_idx]
        ]
    )
    offsets = run_offsets(packed_coords)
    row, column = np.divmod(packed_coords[offsets[:-1]], 1 << 32)
    frequencies = (
        np.diff(offsets) * RATE_WORDS / (words.counts()[row] + SMOOTHING_WORDS)
    )
    return SparseRows(len(texts), row, column, np.log1p(frequencies))


def _vectorise_column(column_name: str, features: np.ndarray) -> Column:
    def vectorise_batch(texts: pa.Array) -> pa.Array:
        matrix = _vectorise_texts(texts, features)
        entries = pa.StructArray.from_arrays(
            [matrix.column, matrix.value], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(matrix.row, None, len(texts))), entries
        )

    return map_texts(
        F.col(column_name),
        vectorise_batch,
        "array<struct<column: long, value: double>>",
    ).alias(column_name)


def _to_sparse_rows(vectors: pa.ChunkedArray) -> SparseRows:
    vectors = vectors.combine_chunks()
    column, value = (field.to_numpy() for field in vectors.flatten().flatten())
    return SparseRows(
        len(vectors), parent_indices(vectors.value_lengths().to_numpy()), column, value
    )
