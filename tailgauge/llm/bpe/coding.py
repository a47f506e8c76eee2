"""BPE encoding and decoding of columns. Output matches the tokenizers library without added special tokens.

No shuffle is needed. Each task pre-tokenizes its partition into pieces, encodes each distinct piece once, and
reassembles the ids in input order. A partition with more than `INDEX_BYTES` of text is indexed in several windows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_byte_buffer,
    text_slices,
    weighted_slices,
)
from tailgauge.llm.bpe.merging import encode_pieces
from tailgauge.llm.bpe.pieces import PieceSplitter
from tailgauge.llm.bpe.vocabulary import Vocabulary
from tailgauge.llm.tables import text_or_empty

INDEX_BYTES = 16 << 20


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `text` into a `token_ids` column without truncation. Special token strings map to their ids.

    Null or empty text yields an empty array. Duplicate rows, other columns and empty DataFrames pass through, except
    that an existing `token_ids` column is overwritten.
    """
    get_vocabulary = _broadcast_vocabulary(documents, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_texts(batches, get_vocabulary())

    return documents.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 bytes become U+FFFD. Rows
    and other columns pass through as in `encode`.
    """
    get_vocabulary = _broadcast_vocabulary(encoded_df, vocabulary)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = weighted_slices(pc.list_value_length(ids).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [decode_ids(ids[chunk], get_vocabulary()) for chunk in chunks]
        )

    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", F.array()))
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, adding or replacing `token_ids`, `n_tokens` and `decoded`.

    With `packed`, the ids are one binary value of little-endian uint32s, the format training data loaders expect.
    """
    get_vocabulary = _broadcast_vocabulary(documents, vocabulary)

    @F.arrow_udf(
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded string"
    )
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_texts(batches, get_vocabulary()):
            token_counts = pc.list_value_length(ids).cast(pa.int64())
            columns = [
                _pack_ids(ids) if packed else ids,
                token_counts,
                decode_ids(ids, get_vocabulary()),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["token_ids", "n_tokens", "decoded"]
            )

    fields = {
        name: F.col("token_ids")[name] for name in ("token_ids", "n_tokens", "decoded")
    }
    return documents.withColumn(
        "token_ids", round_trip_udf(text_or_empty())
    ).withColumns(fields)


def encode_texts(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Encode a partition's non-null texts into token id lists, preserving order."""
    splitter = PieceSplitter(vocabulary.special_ids)
    window, window_bytes = [], 0
    for texts in batches:
        for chunk in text_slices(texts):
            pieces, text_offsets = splitter.split(texts[chunk])
            window.append((pieces, text_offsets))
            window_bytes += pieces.nbytes + text_offsets.nbytes
            if window_bytes >= INDEX_BYTES:
                yield from _encode_window(window, vocabulary)
                window, window_bytes = [], 0
    yield from _encode_window(window, vocabulary)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each non-null token id list into a string."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    )
    data, token_offsets = to_byte_buffer(vocabulary.spellings.take(valid_ids))
    offsets = token_offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
    return pa.array(
        [str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)],
        pa.string(),
    )


def _broadcast_vocabulary(
    rows: DataFrame, vocabulary: Vocabulary
) -> Callable[[], Vocabulary]:
    """Broadcast the vocabulary and return a getter. Only its fields are sent, so executors don't need this package."""
    broadcast_fields = rows.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return lambda: Vocabulary(**broadcast_fields.value)


def _encode_window(
    window: list[tuple[pa.Array, np.ndarray]], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    dict_array = (
        pa.chunked_array([pieces for pieces, _ in window], pa.binary())
        .dictionary_encode()
        .combine_chunks()
    )
    ids_by_piece = encode_pieces(dict_array.dictionary, vocabulary)
    start = 0
    for pieces, text_offsets in window:
        ids = ids_by_piece.take(dict_array.indices[start : start + len(pieces)])
        yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
        start += len(pieces)


def _pack_ids(ids: pa.Array) -> pa.Array:
    flat_ids = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            flat_ids[start:end].tobytes()
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.binary(),
    )
