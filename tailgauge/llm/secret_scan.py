"""Detect and redact credentials using only Spark expressions, without a shuffle.

Regex rules detect secrets with a known format. Other secrets are detected by entropy: every long run of a character
class is a candidate, and it is reported if the Shannon entropy of any sliding window reaches the class's threshold
and the run is not on the allow-list.
"""

import codecs
import math
import operator
import re
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.expressions import bind, prefix_scan
from tailgauge.llm.tables import text_or_empty


class Rule(NamedTuple):
    """A regex rule. `group` captures the secret and must end the match; `shortest` is the minimum secret length."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


class CharacterClass(NamedTuple):
    """An alphabet used by secrets, with its sliding window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    threshold: float


# Match values assigned to sensitive names, cloud access key ids and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, shortest=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, threshold=3.2),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, threshold=3.8
    ),
)

# Known high-entropy false positives. Each pattern must match the entire candidate.
ALLOWED_PATTERNS = (
    r"[0-9+/_-]+",  # numbers and dates
    r"[A-Z+/_-]+",  # constants and all-caps text
    r"(?!.*[A-Z]{3})(?!.*[A-Za-z][0-9]+[A-Za-z])(?!.*[A-Z][a-z]?[A-Z][a-z]?[A-Z]).*",  # words, names and paths
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(1|256|384|512)-.*",  # integrity digests
    r"(?i).*(example|placeholder|changeme|xxxxxx|abcdefgh|0123456789).*",  # placeholders and alphabets
)

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretPolicy:
    """Secret detection settings. The allow-list suppresses entropy findings only, never rule matches."""

    rules: tuple[Rule, ...] = RULES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_patterns: tuple[str, ...] = ALLOWED_PATTERNS
    allowed_values: tuple[str, ...] = ()

    def allows(self, candidate: Column) -> Column:
        """Return whether a candidate is on the allow-list."""
        patterns = (*self.allowed_patterns, *map(re.escape, self.allowed_values))
        return candidate.rlike(
            rf"\A(?:{'|'.join(f'(?:{pattern})' for pattern in patterns)})\z"
        )


def scan_secrets(
    documents: DataFrame, policy: SecretPolicy = SecretPolicy()
) -> DataFrame:
    """Add a `secrets` column with the (kind, start, end, entropy, match_start) of every secret in the full `text`.

    Offsets are zero-based code point positions and `end` is exclusive. Spans are sorted by start, then by the order
    of rules and classes in the policy. Spans of different kinds may overlap. Only `entropy` spans have an entropy.
    `start` is the offset of the secret itself; `match_start` includes any matched prefix, such as `token = `.

    Null or empty text has no secrets. Rows are scanned independently, so duplicate rows, nulls in other columns and
    empty tables pass through. An existing `secrets` column is replaced.
    """
    # A generator keeps the optimizer from repeating the scan in each downstream expression or filter that uses it.
    return documents.withColumn(
        "secrets", F.explode(F.array(find_secret_spans(text_or_empty(), policy)))
    )


def redact_secrets(
    documents: DataFrame, policy: SecretPolicy = SecretPolicy(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping or adjacent spans.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    text = text_or_empty()

    def redact_spans(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, F.array_join(_split_around_spans(text, spans), mask)
        ).otherwise(F.col("text"))

    return documents.withColumn(
        "text", bind(find_secret_spans(text, policy), redact_spans)
    )


def find_secret_spans(text: Column, policy: SecretPolicy = SecretPolicy()) -> Column:
    """Return the secret spans in a non-null text column, as described in `scan_secrets`."""
    findings = [
        *((rule.kind, _find_rule_spans(text, rule)) for rule in policy.rules),
        *(
            (ENTROPY_KIND, _find_entropy_spans(text, char_class, policy))
            for char_class in policy.classes
        ),
    ]

    def tag_spans(order: int, kind: str, spans: Column) -> Column:
        def tag_span(span: Column) -> Column:
            tags = F.lit(order).alias("order"), F.lit(kind).alias("kind")
            return F.struct(
                *_fields(span, "start"),
                *tags,
                *_fields(span, "end", "entropy", "match_start"),
            )

        return F.transform(spans, tag_span)

    ordered = F.sort_array(
        F.concat(
            *(tag_spans(order, *finding) for order, finding in enumerate(findings))
        )
    )
    return F.transform(
        ordered,
        lambda span: F.struct(
            *_fields(span, "kind", "start", "end", "entropy", "match_start")
        ),
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of `candidate`.

    The candidate must use only the class's alphabet and be at least one window long.

    For character counts c, the entropy is log2(window) - sum(c log2 c) / window. Each step changes only the counts
    of the outgoing and incoming characters, so only two terms of the sum are updated. The sum uses fixed-point
    arithmetic to avoid accumulating rounding error.
    """
    window, scale = char_class.window, 2**40
    terms = [
        round(scale * count * math.log2(count or 1)) for count in range(window + 1)
    ]
    term_deltas = F.array(
        *(
            F.lit(terms[count + 1] - terms[count]).cast("long")
            for count in range(window)
        )
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("least"),
        )

    def compute_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = codes[index]
            outgoing = F.get(codes, index - window)
            counts = acc["counts"]
            outgoing_delta = F.when(
                index >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0)

            def is_outgoing(code: Column) -> Column:
                return code.eqNullSafe(outgoing).cast("int")

            total = (
                acc["total"]
                - outgoing_delta
                + term_deltas[counts[incoming] - is_outgoing(incoming)]
            )
            new_counts = F.transform(
                counts,
                lambda count, code: count
                + (code == incoming).cast("int")
                - is_outgoing(code),
            )
            return build_state(
                new_counts,
                total,
                F.when(index >= window - 1, F.least(acc["least"], total)),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        )["least"]

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(char_class.alphabet), character) - 1,
    )
    return math.log2(window) - bind(codes, compute_min_total) / float(scale * window)


def _find_rule_spans(text: Column, rule: Rule) -> Column:
    matches = F.filter(
        _find_regex_matches(text, rule.pattern, rule.group),
        lambda span: F.length(span["value"]) >= rule.shortest,
    )
    return F.transform(
        matches, lambda span: span.withField("entropy", F.lit(None).cast("double"))
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, policy: SecretPolicy
) -> Column:
    runs = _find_regex_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", 0
    )
    candidates = F.filter(runs, lambda run: ~policy.allows(run["value"]))
    scored = F.transform(
        candidates,
        lambda run: run.withField(
            "entropy", max_window_entropy(run["value"], char_class)
        ),
    )
    return F.filter(scored, lambda run: run["entropy"] >= char_class.threshold)


def _find_regex_matches(text: Column, pattern: str, group: int) -> Column:
    """Return the (start, end, value) of `group`, plus `match_start`, for each leftmost, non-overlapping match.

    Spark doesn't expose match offsets, so they are computed by splitting the text after each match and taking the
    cumulative sum of the segment lengths.
    """
    segments = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), 0)
    ends = prefix_scan(
        F.transform(segments, lambda segment: F.length(segment)), operator.add
    )

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def with_match_start(span: Column, match: Column) -> Column:
        return span.withField("match_start", span["end"] - F.length(match))

    def locate_matches(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        spans = F.zip_with(
            F.zip_with(values, ends, build_span), matches, with_match_start
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), group), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after `spans`, which must be sorted and non-empty."""
    starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.filter(
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        ),
        lambda gap, index: (gap["length"] > 0)
        | (index == 0)
        | (index == F.size(spans)),
    )

    # UTF-32 allows constant-time indexing by code point. Prepending a BOM preserves a segment's leading U+FEFF.
    def extract_segment(utf32: Column, gap: Column) -> Column:
        with_bom = F.concat(
            F.lit(codecs.BOM_UTF32_BE),
            F.substr(utf32, 4 * gap["start"] + 1, 4 * gap["length"]),
        )
        return F.decode(with_bom, "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda gap: extract_segment(utf32, gap)),
    )


def _fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
