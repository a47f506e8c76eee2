import numpy as np
import pyarrow as pa
import pytest

from tailgauge.llm.byte_network import FILTER_BYTES, ByteNetwork, Chunks
from tailgauge.llm.quality import fit_quality, score_quality
from tailgauge.llm.queries import QUALITY
from tailgauge.llm.tables import read_table
from tests.llm.corpus import LABELS_SCHEMA, table


@pytest.fixture(scope="module")
def network(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    return fit_quality(
        read_table(spark, data_dir, "documents"),
        QUALITY.training_labels(spark, data_dir),
    )


@pytest.mark.parametrize("length", [0, 3, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_window_of_a_text(length):
    text = np.random.default_rng(length).integers(32, 127, length, np.uint8).tobytes()
    chunks = Chunks.of(pa.array(["before", text.decode(), "after"]))
    text_chunks = [row.tobytes().rstrip(b"\xff") for row in chunks.symbols[1:-1]]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(rng)
    network.output[:] = rng.normal(0, 0.3, len(network.output))
    texts = [
        rng.integers(32, 127, size, np.uint8).tobytes().decode()
        for size in (20, 300, 500)
    ]
    chunks = Chunks.of(pa.array(texts))
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name, delta):
        log_odds = network._replace(**{name: getattr(network, name) + delta}).log_odds(
            chunks
        )
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        ), name


def test_held_out_accuracy(spark, data_root, network):
    data_dir = str(data_root / "sf0.1")
    report = QUALITY.report(
        score_quality(read_table(spark, data_dir, "documents"), network)
    )
    predictions = (
        report.join(read_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert predictions[predictions.quality == 1].predicted.mean() > 0.99
    assert predictions[predictions.quality == 0].predicted.mean() < 0.05


def test_end_of_long_text_affects_score(spark, sample_data, network):
    labelled = read_table(spark, sample_data, "documents").join(
        read_table(spark, sample_data, "labels"), "doc_id"
    )
    clean_text = " ".join(
        row.text for row in labelled.where("quality = 1").orderBy("doc_id").collect()
    )
    # The appended spam is synthetic.
    documents = table(
        spark, enumerate([clean_text, clean_text + "buy$$$ now### " * 90_000])
    )
    clean_row, spam_row = sorted(score_quality(documents, network).collect())
    assert spam_row.score < 0.3 <= clean_row.score


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark, network):
    texts = [None, "", *["The same text."] * 100]
    documents = table(
        spark,
        [(None, text, "x") for text in texts],
        "doc_id long, text string, score string",
    )
    scores = [row.score for row in score_quality(documents, network).collect()]
    assert 0 <= scores[0] == scores[1] <= 1 and len(set(scores[2:])) == 1
    assert score_quality(table(spark, []), network).isEmpty()


def test_scores_default_to_one_half_without_usable_labels(spark):
    documents = table(spark, [(1, "unlabelled"), (2, "beyond the bound")])
    untrained_network = fit_quality(
        documents, table(spark, [(1, None), (2, 1)], LABELS_SCHEMA), max_bytes=10
    )
    assert [
        row.score for row in score_quality(documents, untrained_network).collect()
    ] == [0.5, 0.5]
