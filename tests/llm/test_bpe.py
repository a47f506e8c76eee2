import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tailgauge.llm.bpe import coding
from tailgauge.llm.bpe.coding import decode, encode, encode_and_decode, encode_texts
from tailgauge.llm.bpe.vocabulary import Vocabulary
from tailgauge.llm.queries import (
    TOKENIZER_FILE,
    bpe_round_trip,
    load_standard_vocabulary,
)
from tailgauge.llm.tables import read_table
from tests.llm.corpus import get_physical_plan, table


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def assert_encoding_matches_reference(texts, vocabulary, library):
    actual_ids = [
        ids
        for batch in encode_texts([pa.array(texts)], vocabulary)
        for ids in batch.to_pylist()
    ]
    for text, ids, expected in zip(
        texts,
        actual_ids,
        library.encode_batch(texts, add_special_tokens=False),
        strict=True,
    ):
        assert ids == expected.ids, ascii(text[:200])


def test_encoding_matches_reference_for_edge_case_strings(vocabulary, library):
    rng = random.Random(5)
    fragments = [
        *"''  \n\t\r\x00\x1c\x85\xa0stmdSé1²!.中😀",
        *map(chr, (0x301, 0x2003, 0x2028, 0x3000, 0xFEFF)),
    ]
    fragments += ["re", "ve", "ll", "l", "the", "<|endoftext|>", "<|", "endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(30_000)
    ]
    assert_encoding_matches_reference(texts, vocabulary, library)


def test_encoding_matches_reference_for_all_unicode_planes(vocabulary, library):
    code_points = [
        point for point in range(0, 0x110000, 37) if not 0xD800 <= point < 0xE000
    ]
    assert_encoding_matches_reference(
        [f"a{chr(point)}'s {chr(point)}1" for point in code_points], vocabulary, library
    )


def test_encodes_long_runs_across_index_windows(vocabulary, library, monkeypatch):
    monkeypatch.setattr(coding, "INDEX_BYTES", 1000)
    patterns = ["a", "ab", " ", "\n", "0", "=", "é", "ha ", "-"]
    assert_encoding_matches_reference(
        [pattern * count for pattern in patterns for count in (3, 4, 7, 33, 150_001)],
        vocabulary,
        library,
    )


def test_decoding_matches_reference_for_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(6)
    id_pool = [*range(120, 260), 50256, 60000, *rng.sample(range(50000), 50)]
    id_sequences = [rng.choices(id_pool, k=rng.randint(0, 12)) for _ in range(500)]
    df = table(
        spark,
        enumerate([*id_sequences, None, [None, -5, 64]]),
        "doc_id long, token_ids array<int>",
    )
    decoded = [row.decoded for row in sorted(decode(df, vocabulary).collect())]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        "",
        "a",
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark, vocabulary):
    rows = [
        (None, None, "x", 1),
        (1, "", "x", 1),
        (2, "Hello world", "x", 1),
        (2, "Hello world", "x", 1),
    ]
    documents = table(
        spark, rows, "doc_id long, text string, token_ids string, decoded int"
    )
    expected = [
        ([], ""),
        ([], ""),
        ([15496, 995], "Hello world"),
        ([15496, 995], "Hello world"),
    ]
    for result in (
        decode(encode(documents, vocabulary), vocabulary),
        encode_and_decode(documents, vocabulary),
    ):
        assert result.select("token_ids", "decoded").collect() == expected


def test_handles_empty_input(spark, vocabulary):
    assert encode_and_decode(table(spark, []), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_report_matches_reference_without_shuffle(
    spark, sample_data, library
):
    report = bpe_round_trip(spark, sample_data)
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("coded(") == 1
    )
    expected = set()
    for row in read_table(spark, sample_data, "documents").collect():
        ids = np.array(library.encode(row.text, add_special_tokens=False).ids, "<u4")
        expected.add(
            (
                row.doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(row.text.encode()).hexdigest(),
            )
        )
    assert set(report.collect()) == expected
