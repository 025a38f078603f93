"""Token counting with a unigram vocabulary, using a trie to cache the Viterbi forward pass.

The best segmentation of a prefix does not depend on what follows it. Each worker therefore inserts
its distinct pre-tokens into a trie whose nodes store the forward score. A prefix is scored once no
matter how many pre-tokens share it, and a pre-token's count is read from its terminal node.
"""

import math
from array import array
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import (
    Batches,
    unflatten_bytes,
    slice_batches,
    flatten_bytes,
    create_worker_cache,
)
from tillbook.llm.frames import valid_utf8_text, with_derived_columns

# SentencePiece's space marker, and the penalty subtracted from its lowest score for unknown characters.
_SPACE_SIGN, _UNKNOWN_PENALTY = "▁", 10.0
_COLUMNS = ("n_tokens", "log_probability")


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read each piece's log probability from a SentencePiece model, decoding space markers.

    Unigram models store log probabilities directly. BPE models store integer merge ranks instead,
    so their pieces are assigned Zipf probabilities in id order.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_SIGN, " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], trie_nodes: int = 1_000_000
) -> DataFrame:
    """Add `n_tokens` and `log_probability` for each text's most likely segmentation.

    As in SentencePiece, a space is prepended to the text, unknown characters fall back to one token
    per UTF-8 byte, and ties between segmentations are broken by the longer final piece. Null and
    empty texts have 0 tokens. Rows are processed independently, without a shuffle. A worker resets
    its trie once it exceeds `trie_nodes` nodes, which bounds memory without affecting the counts.
    """
    if any(" " in piece.lstrip(" ") for piece in piece_scores):
        raise ValueError("a piece may hold spaces only at its start")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        build_suffix_scores(piece_scores)
    )
    unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
    has_multiline_pieces = any("\n" in piece[1:] for piece in piece_scores)
    worker_cache = create_worker_cache(docs.sparkSession)

    @F.arrow_udf("n_tokens long, log_probability double")
    def unigram_counts(batches: Batches) -> Batches:
        for texts in slice_batches(batches):
            trie = worker_cache.value.get("trie")
            if trie is None or len(trie) > trie_nodes:
                trie = worker_cache.value["trie"] = ForwardTrie(
                    vocabulary.value, unknown_score
                )
            pre_tokens, text_indices = _pre_tokenize(texts, has_multiline_pieces)
            codes = pre_tokens.indices.to_numpy()
            counts, scores = (
                np.bincount(text_indices, terminal_values[codes], len(texts))
                for terminal_values in trie.look_up(
                    pre_tokens.dictionary.to_numpy(False)
                )
            )
            yield pa.StructArray.from_arrays(
                [counts.astype(int), scores.astype(float)], _COLUMNS
            )

    text = F.replace(valid_utf8_text(), F.lit(_SPACE_SIGN), F.lit(" "))
    counts = unigram_counts(
        F.when(F.col("text") != "", F.concat(F.lit(" "), text)).otherwise("")
    )
    return with_derived_columns(
        docs, counts, lambda result: {name: result[name] for name in _COLUMNS}
    )


def _pre_tokenize(
    texts: pa.Array, has_multiline_pieces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries no piece can cross. Return the pre-tokens and their text indices."""
    data, text_offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    if not has_multiline_pieces:
        is_boundary[:-1] |= data == ord("\n")
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, text_offsets))
    )
    return (
        unflatten_bytes(data, boundaries).view(pa.string()).dictionary_encode(),
        text_indices,
    )


def build_suffix_scores(piece_scores: Mapping[str, float]) -> dict[str, float]:
    """Return the piece scores, adding `-inf` for each suffix that is not itself a piece.

    This lets a backward search for pieces ending at a position stop at the first missing key.
    """
    suffixes = (
        piece[start:] for piece in piece_scores for start in range(1, len(piece))
    )
    return dict.fromkeys(suffixes, -math.inf) | dict(piece_scores)


class ForwardTrie:
    """A pre-token trie that stores the score and token count of each prefix's best segmentation."""

    def __init__(self, suffix_scores: Mapping[str, float], unknown_score: float):
        self._endings = suffix_scores
        self._unknown_score = unknown_score
        self._children: dict[int, int] = {}
        self._terminals: dict[str, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])

    def __len__(self) -> int:
        return len(self._children)

    def look_up(self, pre_tokens: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log probability of each pre-token, inserting unseen ones."""
        get_terminal = self._terminals.get
        terminals = np.array(
            [
                get_terminal(pre_token) or self._insert(pre_token)
                for pre_token in pre_tokens
            ],
            int,
        )
        return np.asarray(self._counts)[terminals], np.asarray(self._scores)[terminals]

    def _insert(self, pre_token: str) -> int:
        path, node = [], 0
        for code_point in map(ord, pre_token):
            path.append(node)
            edge = node << 21 | code_point
            node = self._children.get(edge)
            if node is None:
                node = self._children[edge] = self._new_node(pre_token, path)
        self._terminals[pre_token] = node
        return node

    def _new_node(self, pre_token: str, path: list[int]) -> int:
        """Run one Viterbi step to create the node for a prefix, given its ancestors in `path`."""
        scores = self._scores
        suffix_scores = self._endings
        end = len(path)
        best_score = -math.inf
        predecessor = 0
        n_tokens = 1
        if suffix_scores.get(last_char := pre_token[end - 1], best_score) == best_score:
            best_score = scores[path[-1]] + self._unknown_score
            predecessor = path[-1]
            n_tokens = len(last_char.encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                predecessor = path[start]
                n_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[predecessor] + n_tokens)
        return len(scores) - 1
