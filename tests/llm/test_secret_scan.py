"""Tests for secret scanning and redaction. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tailgauge.llm.queries import secret_scan
from tailgauge.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretPolicy,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tailgauge.llm.tables import read_table
from tests.llm.corpus import get_physical_plan, uses_python_udf, table

RANDOM_KEY = "q7Zp2LxV9bTn4KcR8mWd3HsY"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text, whole=False):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_max_entropy(text, width):
    window_counts = (
        Counter(text[start : start + width]).values()
        for start in range(len(text) - width + 1)
    )
    return max(
        -sum(count / width * math.log2(count / width) for count in counts)
        for counts in window_counts
    )


def collect_secret_spans(spark, texts, policy=SecretPolicy()):
    rows = sorted(scan_secrets(table(spark, enumerate(texts)), policy).collect())
    return [[tuple(span)[:3] for span in row.secrets] for row in rows]


def test_rules_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "QWERTY12", "0f3a" * 4, "ab" * 9]
    texts = [
        "token=token = abcdefghij",
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    actual = [
        [span for span in spans if span[0] != "entropy"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(3), characters.window
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[-rng.randint(1, 66) :], k=width + rng.randint(0, 60)
            )
        )
        for _ in range(100)
    ]
    for text, max_entropy in (
        table(spark, enumerate(texts))
        .select("text", max_window_entropy(F.col("text"), characters))
        .collect()
    ):
        assert max_entropy == pytest.approx(
            reference_max_entropy(text, width), abs=1e-9
        )


def test_detects_random_keys_even_inside_low_entropy_strings(spark):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    detected = [
        ("entropy", 2, 34) in spans
        for spans in collect_secret_spans(spark, [f"é {key}." for key in keys])
    ]
    _, width, threshold = CHARACTER_CLASSES[1]
    assert detected == [reference_max_entropy(key, width) >= threshold for key in keys]
    assert sum(detected) >= 0.98 * len(keys)
    padded_spans, hex_spans = collect_secret_spans(
        spark, ["a" * 200 + RANDOM_KEY, "9F3C1E7A5B2D8046C7E1A9B3"]
    )
    assert ("entropy", 0, 224) in padded_spans and ("entropy", 0, 24) in hex_spans


def test_allowlist_suppresses_entropy_matches_but_not_rule_matches(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "THE_QUICK_BROWN_FOX_JUMPS",
        "org/wiki/Quick_brown_fox_1987",
        "3f2b8c1e-9d4a-4e7f-b6a5-0c1d2e3f4a5b",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert collect_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)
    policy = SecretPolicy(allowed_values=(RANDOM_KEY,))
    assert collect_secret_spans(
        spark, [RANDOM_KEY, f"token: {RANDOM_KEY}"], policy
    ) == [[], [("assign", 7, 31)]]


def test_redaction_masks_overlapping_spans_once(spark):
    cases = {
        f'😀 token = "{"0f3a" * 10}" and {RANDOM_KEY}\N{ZERO WIDTH NO-BREAK SPACE}!': (
            '😀 token = "[SECRET]" and [SECRET]\N{ZERO WIDTH NO-BREAK SPACE}!'
        ),
        f"secret=x.{'ab' * 16}.{'cd' * 16}.y": "secret=[SECRET]",
        RANDOM_KEY: "[SECRET]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = sorted(redact_secrets(table(spark, enumerate(cases))).collect())
    assert [row.text for row in redacted] == list(cases.values())


def test_scans_and_redacts_long_text_with_many_secrets(spark):
    text = (
        "é password: hunter2hunter2\n" * 20_000 + "word " * 200_000 + "AKIA" + "A" * 16
    )
    assert collect_secret_spans(spark, [text]) == [reference_secret_spans(text)]
    assert (
        redact_secrets(table(spark, [(1, text)])).first().text.count("[SECRET]")
        == 20_001
    )


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark):
    documents = table(
        spark,
        [(None, None, 1), (1, "", 2), (1, "", 2)],
        "doc_id long, text string, secrets int",
    )
    assert [row.secrets for row in scan_secrets(documents).collect()] == [[], [], []]
    assert collect_secret_spans(spark, []) == []


def test_report_matches_reference_without_shuffle_or_python_udf(spark, sample_data):
    report = secret_scan(spark, sample_data)
    assert "Exchange" not in get_physical_plan(report) and not uses_python_udf(report)
    documents = read_table(spark, sample_data, "documents").collect()
    expected = {
        row.doc_id: reference_secret_spans(row.text, whole=True) for row in documents
    }
    assert any(expected.values())
    for row in report.collect():
        spans = expected.pop(row.doc_id)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not expected


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'😀 token = "{"a" * 32}"', f"secret=x {'0' * 31}api_key:abcdefgh", None]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:43,hex:11:43", "hex:9:41,assign:40:56", ""]
    rows = sorted(secret_scan(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in expected
    ]
