"""Byte-level BPE vocabulary loaded from a Hugging Face tokenizers JSON file."""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

MAX_FILE_BYTES = 64 << 20

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: byte to token id, merge rank to (left, right, merged) ids, and token id to bytes."""

    byte_ids: np.ndarray
    merges: np.ndarray
    spellings: pa.Array
    special_ids: dict[bytes, int]
    _sorted_pairs: np.ndarray
    _sorted_ranks: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer file on the driver. The file size is capped because every task gets a copy."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        tokenizer = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = tokenizer["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        special_ids = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(byte_decoder[char] for char in token)
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        byte_ids = np.array(
            [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        )
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        ranks = np.argsort(keys).astype(np.int32)
        return cls(byte_ids, merges, token_bytes, special_ids, keys[ranks], ranks)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge rule."""
        keys = _pair_keys(left, right)
        positions = self._sorted_pairs[:-1].searchsorted(keys)
        return np.where(
            self._sorted_pairs[positions] == keys, self._sorted_ranks[positions], -1
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes keep their code points; the rest start at 256."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _is_plain_byte_level(tokenizer: dict) -> bool:
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model = tokenizer["model"]
    return (
        (model["type"], pre_tokenizer.get("type"), tokenizer["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    )
