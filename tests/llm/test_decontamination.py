import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tailgauge.llm import decontamination, seeds
from tailgauge.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tailgauge.llm.words import tokenize_alphanumeric
from tests.llm.corpus import generate_random_words, prose, table

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old capital of the northern kingdom?"


def reference_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if item_word == passage_word else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def get_actual_and_expected_leaks(spark, texts, items, rule=LeakRule()):
    expected = {
        (doc_id, item_id): score
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, words))
        >= 2 * min(rule.min_similarity * len(item), rule.min_words)
    }
    documents = table(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        documents, table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA), rule
    )
    return {
        (row.row_key.doc_id, row.item_id): row.score for row in leaks.collect()
    }, expected


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(1)
    for _ in range(300):
        item, passage = (
            rng.choices(range(5), k=rng.randint(1, size)) for size in (12, 40)
        )
        score, first, last = smith_waterman(np.array(item), np.array(passage))
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[first : last + 1])
        )


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = random.Random(2)
    vocabulary = generate_random_words(rng, 500)
    items = [prose(rng, vocabulary, length) for length in (15, 25, 40, 60)]

    def apply_random_edits(words, edit_rate):
        replacements = ([], prose(rng, vocabulary, 1), prose(rng, vocabulary, 2))
        return [
            token
            for word in words
            for token in (
                rng.choice(replacements) if rng.random() < edit_rate else [word]
            )
        ]

    texts = [prose(rng, vocabulary, 150) for _ in range(100)]
    for words in texts[:60]:
        pos = rng.randrange(150)
        words[pos:pos] = apply_random_edits(
            rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3, 0.7])
        )
    expected = {
        (doc_id, item_id): score
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, words)) >= min(len(item), 26)
    }
    documents = table(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        documents, table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    assert len(expected) > 35
    assert {
        (row.row_key.doc_id, row.item_id): row.score for row in leaks.collect()
    } == expected


def test_finds_heavily_edited_copies_among_exact_copies(spark):
    # The items and their corrupted copies are synthetic. Each copy preserves one word trigram.
    rng = random.Random(3)
    items = [generate_random_words(rng, 16) for _ in range(4)]
    texts = items * 25
    for item in items:
        for trigram_start in range(0, 13, 3):
            replaced_positions = {
                *range(trigram_start - 1, -1, -3),
                *range(trigram_start + 3, 16, 3),
            }
            texts.append(
                [
                    "0" if pos in replaced_positions else word
                    for pos, word in enumerate(item)
                ]
            )
    actual, expected = get_actual_and_expected_leaks(spark, texts, items)
    assert len(actual) == len(expected) == len(texts)
    assert actual == expected


def test_finds_copies_with_evenly_spaced_edits_across_multiple_indexes(
    spark, monkeypatch
):
    # The items and their corrupted copies are synthetic. No copy preserves a word trigram.
    monkeypatch.setattr(decontamination, "WORDS_PER_INDEX", 60)
    rng = random.Random(4)
    items = [generate_random_words(rng, length) for length in (15, 30, 60)]
    texts = [
        ["0" if pos % 3 == 2 else word for pos, word in enumerate(item)]
        for item in items
    ]
    texts += [[word for pos, word in enumerate(item) if pos % 3 != 2] for item in items]
    texts += [[token for word in item for token in (word, "0")] for item in items]
    texts += [
        items[2][::2],
        ["0" if pos % 2 else word for pos, word in enumerate(items[2])],
    ]
    actual, expected = get_actual_and_expected_leaks(spark, texts, items)
    assert len(actual) == len(expected) == len(texts)
    assert actual == expected


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(0.2), LeakRule(0.8, 3)])
def test_every_leak_overlaps_a_candidate_region(rule, monkeypatch):
    monkeypatch.setattr(seeds, "HITS_AT_ONCE", 2000)
    rng = random.Random(5)
    items = [rng.choices("abcdefghij", k=rng.randint(3, 16)) for _ in range(40)]
    texts = [rng.choices("abcdefghij", k=rng.randint(1, 90)) for _ in range(100)]
    item_words, text_words = (
        tokenize_alphanumeric(pa.array(map(" ".join, word_lists)))
        for word_lists in (items, texts)
    )
    lengths = item_words.counts()
    index = seeds.SeedIndex(
        np.arange(len(items)), item_words.hashes(), lengths, rule.least_scores(lengths)
    )
    overlaps = []
    for text, candidates in zip(texts, index.stretches(text_words).to_pylist()):
        for item_id, item in enumerate(items):
            score, first, last = smith_waterman(np.array(item), np.array(text))
            if (
                score / (2 * len(item)) >= rule.min_similarity
                or score >= 2 * rule.min_words
            ):
                leak_regions = range(first // len(item), last // len(item) + 1)
                overlaps.append(
                    any(
                        {"item": item_id, "stretch": region} in candidates
                        for region in leak_regions
                    )
                )
    assert len(overlaps) > 100 and all(overlaps)


def test_handles_many_copies_long_texts_nulls_ties_and_column_collisions(spark):
    edited_question = (
        "WHICH river flows through the “old capital” of a northern kingdom"
    )
    rows = [
        (doc_id, f"Né 😀 {doc_id}: {edited_question}! More.")
        for doc_id in range(100, 200)
    ]
    rows += [
        (1, "the old capital " * 100_000 + QUESTION),
        (2, None),
        (3, ""),
        (4, "the old capital"),
        (4, QUESTION),
    ]
    rows += [(None, QUESTION)] * 2
    documents = table(
        spark,
        [(*row, 1, 2) for row in rows],
        "doc_id long, text string, seed int, row_key int",
    )
    benchmark = table(
        spark,
        [(8, QUESTION), (7, QUESTION), (7, QUESTION), (5, None), (None, "old capital")],
        ITEMS_SCHEMA,
    )
    match_length = len(QUESTION) - 1
    assert Counter(map(tuple, flag_contaminated(documents, benchmark).collect())) == {
        **{
            (doc_id, True, 2, 7, 16 / 22, 10, 10 + len(edited_question)): 1
            for doc_id in range(100, 200)
        },
        (1, True, 2, 7, 1.0, 1_600_000, 1_600_000 + match_length): 1,
        **{(doc_id, False, 0, None, 0.0, None, None): 1 for doc_id in (2, 3, 4)},
        (4, True, 2, 7, 1.0, 0, match_length): 1,
        (None, True, 2, 7, 1.0, 0, match_length): 2,
    }


def test_empty_benchmark_keeps_all_documents(spark):
    rows = [(1, QUESTION), (2, None)]
    assert (
        sorted(
            drop_contaminated(
                table(spark, rows), table(spark, [], ITEMS_SCHEMA)
            ).collect()
        )
        == rows
    )
