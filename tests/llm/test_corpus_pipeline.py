"""Tests for the corpus pipeline. The toxic text and the credential are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_random_words, prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets string"


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None, "x", "y")
        for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = generate_random_words(rng, 2000)

    def make_text(length=100):
        return " ".join(prose(rng, vocabulary, length))

    question = make_text(30)
    text_before_secret = make_text()
    clean = [
        *((doc_id, make_text()) for doc_id in range(100)),
        (200, None),
        (201, ""),
        (202, make_text(100_000)),
        (None, make_text()),
    ]
    toxic = [(doc_id, f"{make_text()} idiot moron") for doc_id in range(100, 140)]
    duplicates = [(300, clean[0][1]), (301, clean[1][1] + " with a tail"), clean[2]]
    with_leaks = [
        (302, f"{make_text()} {question.upper()}"),
        (303, f"{text_before_secret} password: hunter2hunter2"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + with_leaks,
        labels,
        [(1, question)],
    )

    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len(rows) == len(clean) + 1
    assert {row.doc_id: row.text for row in rows} == dict(clean) | {
        303: f"{text_before_secret} password: [SECRET]"
    }
    for row in rows:
        assert (
            row.round_trips
            and row.n_tokens == len(row.token_ids)
            and bool(row.text) == bool(row.token_ids)
        )
        assert (row.n_chars or 0, row.score, row.secrets) == (
            len(row.text or ""),
            "x",
            "y",
        )


@pytest.mark.parametrize("name", ["toxicity", "decontamination", "secrets"])
def test_stage_preserves_schema_on_empty_input(spark, tmp_path, name):
    data_dir = write_corpus(spark, tmp_path, [], [(1, 1)], [(1, "one short test item")])
    documents = table(spark, [], DOCUMENTS_SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, data_dir)
    assert result.dtypes == documents.dtypes and result.isEmpty()
