"""Byte-level BPE over Arrow batches, using the `tokenizers` library.

The library merges characters, so each of the 256 byte values is mapped to a printable character.
Decoding inverts that mapping and concatenates the bytes before decoding them as UTF-8, since one
character can span several tokens.
"""

import base64
from itertools import batched, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillbook.llm.batches import (
    Batches,
    unflatten_bytes,
    slice_batches,
    flatten_bytes,
    list_offsets,
    create_worker_cache,
)
from tillbook.llm.frames import valid_utf8_text, with_derived_columns

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
_SLICE_SIZE, _CHUNKS_PER_CALL = 1 << 20, 512
# Limits for the per-worker token id cache: number of chunks and maximum bytes per chunk.
_KNOWN_CHUNKS, _KNOWN_CHUNK_BYTES = 300_000, 32


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character: itself if printable, otherwise the next one from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    replacements = {byte: chr(256 + index) for index, byte in enumerate(unprintable)}
    return {byte: replacements.get(byte, chr(byte)) for byte in range(256)}


def load_bpe_tokenizer(rank_file: str) -> Tokenizer:
    """Load a tokenizer from a file with a base64-encoded token and its rank on each line.

    The tokenizer uses the GPT-2 split pattern and has no special tokens. Any adjacent pair that
    forms a token can merge. Merges are ordered by that token's rank, which is also its id.
    """
    byte_encoder = bytes_to_unicode()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
        for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, *, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids`, with each token's code point offsets in `token_starts` and `token_ends`.

    When a character is split across tokens, each token spans the whole character. Null and empty
    texts produce no tokens. Rows are encoded independently, without a shuffle. With `round_trip`,
    `decoded_bytes` is added in the same pass, avoiding the second Python worker per task that a
    separate `decode` call would need.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    cache = create_worker_cache(docs_df.sparkSession)
    token_bytes = _token_bytes(tokenizer)
    fields = dict.fromkeys(["token_ids", "token_starts", "token_ends"], "array<int>")
    if round_trip:
        fields["decoded_bytes"] = "binary"

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def bpe_encode(batches: Batches) -> Batches:
        lengths = pc.binary_length(token_bytes).to_numpy()
        for texts in slice_batches(batches, _SLICE_SIZE):
            data, text_offsets = flatten_bytes(texts)
            ids = _encode_chunks(
                _split_chunks(data, text_offsets),
                tokenizer_bc.value,
                lengths,
                cache.value,
            )
            columns = _compute_token_spans(ids, lengths[ids], data, text_offsets)
            if round_trip:
                columns.append(_decode_tokens(columns[0], token_bytes))
            yield pa.StructArray.from_arrays(columns, list(fields))

    tokens = bpe_encode(valid_utf8_text())
    return with_derived_columns(
        docs_df, tokens, lambda encoded: {name: encoded[name] for name in fields}
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `token_ids`, adding the exact `decoded_bytes` and `decoded_text`.

    If the ids start or end mid-character, as in a window sliced from a longer sequence, the text
    contains U+FFFD but the bytes keep the fragment, so concatenating the windows' bytes restores
    the original. Null or unknown ids become U+FFFD in both columns. A null list decodes as empty.
    """
    token_bytes = _token_bytes(tokenizer)

    @F.arrow_udf("binary")
    def bpe_decode(batches: Batches) -> Batches:
        for token_ids in slice_batches(batches, _SLICE_SIZE):
            yield _decode_tokens(token_ids, token_bytes)

    decoded_df = df.withColumn("decoded_bytes", bpe_decode("token_ids"))
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", text)


def _compute_token_spans(
    ids: np.ndarray, lengths: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
) -> list[pa.Array]:
    """Return each text's token ids and start and end offsets, given the tokens' byte lengths."""
    token_offsets = list_offsets(lengths)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    row_offsets = np.searchsorted(token_offsets, text_offsets).astype(np.int32)
    starts = cumulative_chars[token_offsets[:-1]] - 1
    ends = cumulative_chars[token_offsets[1:] - 1]
    text_start = starts[np.repeat(row_offsets[:-1], np.diff(row_offsets))]
    columns = (ids, starts - text_start, ends - text_start)
    return [pa.ListArray.from_arrays(row_offsets, column) for column in columns]


def _decode_tokens(token_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    data, token_offsets = flatten_bytes(tokens)
    row_offsets = list_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
    return unflatten_bytes(data, token_offsets[row_offsets])


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup array from token id to bytes, with a final U+FFFD entry for unknown ids."""
    byte_decoder = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [bytes_by_id.get(i, "�".encode()) for i in range(max(bytes_by_id) + 2)]
    )


def _split_chunks(data: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """Split before the last space or line feed preceding each word, as the GPT-2 pattern does."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[text_offsets] = True
    is_boundary[
        spaces[
            ~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)
            & ~is_boundary[spaces + 1]
        ]
    ] = True
    return unflatten_bytes(data, np.flatnonzero(is_boundary))


def _encode_chunks(
    chunks: pa.Array,
    tokenizer: Tokenizer,
    lengths: np.ndarray,
    cache: dict[bytes, bytes],
) -> np.ndarray:
    """Return the token ids of all chunks in order.

    Most chunks are common words whose packed ids are already in `cache`.
    """
    encoded = chunks.dictionary_encode()
    unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
    new_entries = {}
    for batch in batched(
        filterfalse(cache.__contains__, unique_chunks), _CHUNKS_PER_CALL
    ):
        words = [chunk.decode() for chunk in batch]
        ids = np.array(
            tokenizer.encode_batch_fast([words], is_pretokenized=True)[0].ids, np.int32
        )
        offsets = np.searchsorted(
            list_offsets(lengths[ids]), list_offsets([*map(len, batch)])
        )
        packed_ids = unflatten_bytes(ids.view(np.uint8), offsets * ids.itemsize)
        new_entries.update(zip(batch, packed_ids.to_numpy(zero_copy_only=False)))
    ids_by_chunk = pa.array(
        [cache.get(chunk) or new_entries[chunk] for chunk in unique_chunks], pa.binary()
    )
    if len(cache) < _KNOWN_CHUNKS:
        cache.update(
            (chunk, ids)
            for chunk, ids in new_entries.items()
            if len(chunk) <= _KNOWN_CHUNK_BYTES
        )
    return flatten_bytes(ids_by_chunk.take(encoded.indices))[0].view(np.int32)
