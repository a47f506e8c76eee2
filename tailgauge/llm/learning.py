"""Shared classifier training utilities: bounded sampling of labelled documents, and gradient descent."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.selection import sample_by_hash
from tailgauge.llm.tables import text_or_empty


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents that have a (doc_id, label) row in `labels`.

    Returns (lot, label, text), where `lot` is the id hash used for sampling. Null ids, labels and texts carry no
    training signal and are dropped. Multiple labels for an id are averaged; of multiple texts, the first in sort
    order is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg("label").alias("label"), F.xxhash64("doc_id").alias("lot")
    )
    sampled_labels = sample_by_hash(mean_labels, F.col("lot"), max_rows)
    texts = documents.where(F.isnotnull("text")).select(
        "doc_id", text_or_empty().alias("text")
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero."""

    DECAYS = 0.9, 0.99

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = [
            (np.zeros(param.shape), np.zeros(param.shape)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to each parameter."""
        rate, (beta1, beta2) = self._rate * (1 - self._done / self._steps), self.DECAYS
        self._done += 1
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            param -= (
                rate
                * exp_avg
                / (1 - beta1**self._done)
                / (np.sqrt(exp_avg_sq / (1 - beta2**self._done)) + 1e-8)
            )
