import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tailgauge.llm.jaccard import answers, index, shingles
from tailgauge.llm.jaccard.index import reachable_entries
from tailgauge.llm.jaccard.join import drop_near_duplicates, jaccard_join
from tailgauge.llm.jaccard.shingles import SimilarityConfig
from tests.llm.corpus import (
    generate_random_words,
    reference_connected_components,
    prose,
    table,
)


def shingle_set(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, similarity):
    shingle_sets = {
        doc_id: shingle_set(text, similarity.words) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= similarity.percent * (len(set_a) + len(set_b) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(doc_shingles), components[doc_id], degrees[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    )


def generate_near_duplicate_corpus(seed):
    """Generate rows with copies at varying edit distances, edit chains, shared passages, and short or empty texts."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(rng, 300)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = prose(
                rng, vocabulary, rng.randint(0, 2)
            )
        return words

    texts = [prose(rng, vocabulary[:3], rng.randint(1, 14)) for _ in range(80)]
    for length in (12, 30, 60, 120, 250):
        original = revision = prose(rng, vocabulary, length)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + length // 25))
            for _ in range(70)
        ]
        texts += [revision := apply_random_edits(revision, 1) for _ in range(30)]
        texts += [
            original + prose(rng, vocabulary, rng.randint(0, length // 3))
            for _ in range(25)
        ]
    corpus = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    corpus += [
        None,
        None,
        "",
        " \x0b",
        "É",
        "é",
        "A b",
        "a B",
        "a\xa0b",
        corpus[100].upper(),
    ]
    rng.shuffle(corpus)
    return list(enumerate(corpus))


def test_jaccard_join_matches_brute_force(spark):
    rows = generate_near_duplicate_corpus(1)
    similarity = SimilarityConfig(words=3, percent=90)
    assert sorted(
        jaccard_join(table(spark, rows), similarity).collect()
    ) == brute_force_near_duplicates(rows, similarity)


def test_splitting_posting_lists_and_clusters_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT", 3)
    monkeypatch.setattr(index, "ENTRIES_PER_PART", 8)
    monkeypatch.setattr(answers, "BLOCK_WEIGHT", 1000)
    rows = generate_near_duplicate_corpus(2)
    similarity = SimilarityConfig(words=2, percent=85)
    assert sorted(
        jaccard_join(table(spark, rows), similarity).collect()
    ) == brute_force_near_duplicates(rows, similarity)


def test_counts_near_duplicates_without_pairwise_comparison_when_original_is_absent(
    spark, monkeypatch
):
    monkeypatch.setattr(answers, "derive_overlaps", None)
    original = [f"w{pos}" for pos in range(50)]
    rows = [
        (pos, " ".join([*original[:pos], f"edit{pos}", *original[pos + 1 :]]))
        for pos in range(50)
    ]
    joined = jaccard_join(table(spark, rows), SimilarityConfig(words=1, percent=90))
    assert sorted(joined.collect()) == [(doc_id, 50, 0, 49) for doc_id in range(50)]


def test_probe_applies_length_and_positional_filters():
    entries = np.array([(50, 0), (100, 0), (100, 5), (100, 6), (100, 9), (101, 0)])
    (probes, candidates), *_ = reachable_entries(
        np.zeros(6, np.int64), *entries.T, SimilarityConfig(3, 90)
    )
    assert candidates[probes == 1].tolist() == [1, 2]
    assert candidates[probes == 5].tolist() == [1, 5]
    assert 4 not in probes


def test_handles_ties_long_texts_null_and_duplicate_ids_and_column_collisions(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, "a b c d e f g h i j k l"),
        (2, "a b c d e f g h i j k"),
        (3, "a b c d e f g h i j"),
        (None, long_text),
        (4, long_text + " more"),
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
        (None, None),
    ]
    documents = table(
        spark,
        [(*row, "x", None) for row in rows],
        "doc_id long, text string, node string, size int",
    )
    assert Counter(
        map(tuple, jaccard_join(documents, SimilarityConfig(3, 90)).collect())
    ) == {
        (1, 10, 1, 1): 1,
        (2, 9, 1, 1): 1,
        (3, 8, 3, 0): 1,
        (None, 199_998, 4, 1): 1,
        (4, 199_999, 4, 1): 1,
        (5, 1, 5, 1): 2,
        (5, 1, 5, 0): 1,
        (None, 0, None, 0): 1,
    }


def test_deduplication_keeps_one_document_per_component(spark):
    rows = generate_near_duplicate_corpus(3)
    expected_ids = {
        doc_id
        for doc_id, _, component, _ in brute_force_near_duplicates(
            rows, SimilarityConfig()
        )
        if doc_id == component
    }
    duplicate_rows = [row for row in rows[:50] if row[1] and row[1].strip()]
    null_id_rows = [(None, text) for _, text in duplicate_rows]
    schema = "doc_id long, text string, row_key int, word string"
    deduplicated = drop_near_duplicates(
        table(
            spark,
            [(*row, 1, None) for row in rows + duplicate_rows + null_id_rows],
            schema,
        )
    )
    assert sorted(deduplicated.collect()) == [
        (*row, 1, None) for row in rows if row[0] in expected_ids
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
