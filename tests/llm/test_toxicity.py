"""Tests for the toxicity classifier. All comments and labels here are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tailgauge.llm.learning import sample_labelled_documents
from tailgauge.llm.queries import TOXICITY, toxicity_scores
from tailgauge.llm.tables import read_table
from tailgauge.llm.toxicity import counterfactual_pairs, fit_toxicity, score_toxicity
from tests.llm.corpus import LABELS_SCHEMA, generate_random_words, prose, table

VOCABULARY = generate_random_words(random.Random(1), 400)


def make_comment(rng, *extra_words):
    words = [*prose(rng, VOCABULARY, 20), *extra_words]
    rng.shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def skewed_examples(spark):
    """Return documents and labels where one identity term appears only in toxic comments, some with no insult."""
    rng = random.Random(2)
    insults = ["idiot", "moron", "loser"]
    toxic = [
        make_comment(rng, *rng.choice([[insult], [insult, "gay"], ["gay"]]))
        for insult in insults * 60
    ]
    clean = [make_comment(rng, *rng.choice([[], [], ["straight"]])) for _ in range(500)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    return table(spark, enumerate(toxic + clean)), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(skewed_examples):
    return fit_toxicity(*skewed_examples)


def collect_scores(spark, model, texts):
    return np.array(
        [
            row.score
            for row in sorted(
                score_toxicity(table(spark, enumerate(texts)), model).collect()
            )
        ]
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    spark, skewed_examples, model
):
    rng = random.Random(3)
    neutral = [make_comment(rng, "Gay") for _ in range(50)]
    insulting = [
        make_comment(rng, "IDIOT!", identity_term)
        for identity_term in ("gay", "straight") * 25
    ]
    assert (
        collect_scores(
            spark, fit_toxicity(*skewed_examples, pairing_penalty=0), neutral
        )
        >= 0.7
    ).all()
    assert (collect_scores(spark, model, neutral) < 0.7).mean() >= 0.95
    assert (collect_scores(spark, model, insulting) >= 0.7).all()


def test_only_whole_identity_terms_are_swapped(spark):
    documents = table(spark, [(1, "The Cats, and dogs. No catsup!\ncatsé"), (2, None)])
    assert counterfactual_pairs(documents, [("cats", "dogs")]).collect() == [
        ("the cats, and dogs", "the dogs, and cats")
    ]


def test_end_of_long_text_affects_score(spark, model):
    filler = "a " * 300_000
    clean_score, toxic_score = collect_scores(
        spark, model, [filler, filler + "idiot " * 3000]
    )
    assert clean_score < 0.7 <= toxic_score


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark, model):
    documents = table(
        spark,
        [(None, None, "x"), (1, "", "x"), (1, "", "x")],
        "doc_id long, text string, score string",
    )
    empty_text_score = 1 / (1 + np.exp(-model.bias))
    assert [
        row.score for row in score_toxicity(documents, model).collect()
    ] == pytest.approx([empty_text_score] * 3)
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_scores_default_to_one_half_without_usable_labels(spark):
    untrained_model = fit_toxicity(
        table(spark, [(1, "idiot")]),
        table(spark, [(1, None), (None, 1)], LABELS_SCHEMA),
    )
    assert collect_scores(spark, untrained_model, ["idiot", ""]).tolist() == [0.5, 0.5]


def test_sample_respects_max_rows_and_deduplicates_ids(spark):
    documents = table(
        spark,
        [(1, "b"), (1, "a"), (2, None), *((doc_id, "c") for doc_id in range(3, 50))],
    )
    sample = sample_labelled_documents(
        documents, table(spark, [(1, 0), (1, 1), (2, 1)], LABELS_SCHEMA), max_rows=10
    )
    assert sample.select("label", "text").collect() == [(0.5, "a")]
    assert (
        sample_labelled_documents(
            documents,
            table(spark, [(doc_id, 1) for doc_id in range(3, 50)], LABELS_SCHEMA),
            10,
        ).count()
        == 10
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert all(
        zlib.crc32(b"%d" % row.doc_id) % 3 != 1
        for row in TOXICITY.training_labels(spark, data_dir).collect()
    )
    held_out = toxicity_scores(spark, data_dir).where("held_out")
    predictions = held_out.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions[predictions.toxic == 1].predicted.mean() > 0.9
    assert predictions[predictions.toxic == 0].predicted.mean() < 0.005


def test_learns_rare_insult_repeated_in_two_texts(spark):
    rng = random.Random(4)
    toxic = [make_comment(rng, "idiot") for _ in range(28)] + [
        make_comment(rng, *["dolt"] * 4) for _ in range(2)
    ]
    texts = toxic + [make_comment(rng) for _ in range(70)]
    labels = table(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    trained_model = fit_toxicity(table(spark, enumerate(texts)), labels)
    clean_score, toxic_score = collect_scores(
        spark, trained_model, [make_comment(rng), make_comment(rng, *["dolt"] * 4)]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7
