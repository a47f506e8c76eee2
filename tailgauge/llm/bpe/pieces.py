"""Pre-tokenization for byte-level BPE: split texts into pieces that merges cannot cross.

A piece (pre-token) is a special token, an English contraction, a run of letters, digits or symbols with an optional
leading space, or a run of whitespace. Boundary detection is vectorized over a batch by comparing adjacent bytes.
"""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tailgauge.llm.batches import to_byte_buffer

UNKNOWN, LETTER, DIGIT, SIGN, BLANK = range(5)

# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PieceSplitter:
    """Pre-tokenizer that caches the character class of each code point it encounters."""

    def __init__(self, special_tokens: Collection[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self._byte_classes = self._classify(np.arange(256)).tobytes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pieces in order, and each text's offsets into that array."""
        data, text_offsets = to_byte_buffer(texts)
        raw = data.tobytes()
        special_spans = list(self._special_spans(raw, text_offsets))
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = True
        hard_boundaries[np.array(special_spans, int).ravel()] = True

        boundaries = _find_class_boundaries(
            data, self._class_of_bytes(raw), hard_boundaries
        )
        _split_contractions(boundaries, data, hard_boundaries)
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        offsets = np.flatnonzero(boundaries).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(raw)],
        )
        return pieces, np.searchsorted(offsets, text_offsets)

    def _special_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for start, end in pairwise(text_offsets.tolist()):
            yield from (
                match.span() for match in self._special.finditer(raw, start, end)
            )

    def _class_of_bytes(self, raw: bytes) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        classes = np.frombuffer(raw.translate(self._byte_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = np.repeat(
            self._classify(codepoints),
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        return classes

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify code points with the tokenizers library, whose Unicode version may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in set(codepoints[self._classes[codepoints] == UNKNOWN].tolist()):
            examples = ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!"))
            self._classes[code] = next(
                (kind for kind, char in examples if len(split(char + chr(code))) == 1),
                BLANK,
            )
        return self._classes[codepoints]


def _find_class_boundaries(
    data: np.ndarray, classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    # Split off the last whitespace character before non-whitespace. It can be up to three bytes long.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~hard_boundaries[1:-1]
    )
    for _ in range(2):
        last_whitespace -= (data[last_whitespace] & 0xC0) == 0x80
    boundaries[last_whitespace] = True
    return boundaries


def _split_contractions(
    boundaries: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(boundaries[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
