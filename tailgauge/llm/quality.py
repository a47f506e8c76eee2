"""A byte-level quality classifier that is language-agnostic and needs no tokenizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.llm.batches import map_texts
from tailgauge.llm.byte_network import ByteNetwork, Chunks
from tailgauge.llm.learning import Adam, sample_labelled_documents, sigmoid
from tailgauge.llm.tables import text_or_empty
from tailgauge.storage.scratch import materialize

TEXTS_PER_STEP, LEARNING_RATE = 16, 0.01
# Quantising to this step makes the convolution exact in float32, so scores don't depend on how rows are batched.
WEIGHT_QUANTISATION_STEP = 2.0**-8
SCORE_DECIMALS = 10


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a `ByteNetwork` on documents (doc_id, text) and labels (doc_id, label), where 1 means high quality.

    Training uses the full text of at most `max_rows` documents (see `sample_labelled_documents`), capped at
    `max_bytes` in total. If there are no labels, the model scores every text 0.5.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, max_rows).where(
            F.octet_length("text") <= max_bytes
        )
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy("lot"))
    within_budget = sample.select(
        "lot", (cumulative_bytes <= max_bytes).alias("fits")
    ).where("fits")
    examples = sample.join(F.broadcast(within_budget), "lot").toArrow().sort_by("lot")
    texts = examples["text"].combine_chunks()
    targets = examples["label"].to_numpy()

    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    optimiser = Adam(network, LEARNING_RATE, steps)
    for _ in range(steps if len(texts) else 0):
        batch_indices = rng.integers(len(texts), size=TEXTS_PER_STEP)
        optimiser.step(
            network.gradients(
                Chunks.of(texts.take(batch_indices)), targets[batch_indices]
            )
        )
    return network._replace(
        embedding=_quantise_weights(network.embedding),
        filters=_quantise_weights(network.filters),
    )


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, computed from the full text and nothing else.

    Null or empty text is scored as one chunk of padding. Duplicate rows, other columns and empty tables pass
    through; an existing `score` column is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(network.log_odds(Chunks.of(texts))).round(SCORE_DECIMALS)
        )

    return documents.withColumn(
        "score", map_texts(text_or_empty(), score_batch, "double")
    )


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    return (weights / WEIGHT_QUANTISATION_STEP).round() * WEIGHT_QUANTISATION_STEP
