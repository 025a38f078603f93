"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

Batches = Iterator[pa.Array]


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict that each Python worker uses as a local cache across tasks.

    A worker may be replaced at any time, so only cache values that can be recomputed.
    """
    return spark.sparkContext.broadcast({})


def slice_batches(batches: Iterable[pa.Array], target_size: int = 4 << 20) -> Batches:
    """Slice string or list batches on row boundaries to about `target_size` bytes or elements.

    Spark sizes batches by row count, which is a poor estimate of the memory their words need.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        slice_ids = np.cumsum(length_fn(batch).fill_null(0).to_numpy()) // target_size
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, on which `split`, `strip` and `lower` are ASCII-only."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def list_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow offsets: the start of each list, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, along with their Arrow offsets."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        list_offsets(np.full(num_rows, num_cols)), matrix.ravel()
    )


class EncodedWords:
    """The words in a batch of texts, dictionary-encoded so each distinct word is processed once.

    Word `i` is `spellings[codes[i]]` and belongs to text `owners[i]`. `counts` holds the word count
    of each text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        self.owners = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def each(self, dictionary_values: pa.Array) -> np.ndarray:
        """Expand one value per dictionary entry to one value per word occurrence."""
        return dictionary_values.to_numpy(zero_copy_only=False)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words that contain a match for the RE2 pattern."""
        return self.each(pc.match_substring_regex(self.spellings, pattern))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        totals = np.zeros(len(self.counts))
        has_words = self.counts > 0
        starts = list_offsets(self.counts)[:-1][has_words]
        totals[has_words] = np.add.reduceat(word_values, starts, dtype=float)
        return totals

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Average the per-word values for each text, returning 0 for texts with no words."""
        return self.total(word_values) / np.maximum(self.counts, 1)
