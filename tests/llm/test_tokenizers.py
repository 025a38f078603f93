"""Tests for unigram token counts and byte-level BPE against SentencePiece and tiktoken."""

import base64
import hashlib
import math
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    edge_case_rows,
    read_texts,
    write_documents,
)
from tillbook.llm import byte_bpe, jobs
from tillbook.llm.token_counts import (
    ForwardTrie,
    count_tokens,
    build_suffix_scores,
    read_piece_scores,
)

GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=GPT2_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a SentencePiece unigram model protobuf with byte fallback and whitespace preserved."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [
        encode_piece(text.replace(" ", "▁"), score, normal_type)
        for text, score in scores.items()
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return b"".join([*pieces, byte_fallback, keep_spaces])


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings with many pre-tokenization boundary characters."""
    rng = random.Random(0)
    parts = [*"   \n\n\t\r\x1c\x85  　'sdat1.!é日—¿😀", "the", "'ll", "ing"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows(sample_dir):
    return [
        *enumerate(read_texts(sample_dir)[:50] + generate_fuzz_texts(2000)),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.load_bpe_tokenizer(vocabulary_file("byte_bpe_50k.tiktoken"))


def test_unigram_counts_match_sentencepiece(spark, rows, tmp_path):
    piece_scores = read_piece_scores(str(vocabulary_file("piece_bpe_32k.model")))
    # SentencePiece sums scores in float32, where multiples of 0.25 are exact.
    rounded_scores = {
        piece: round(4 * score) / 4 for piece, score in piece_scores.items()
    }
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(build_unigram_model(rounded_scores))
    assert read_piece_scores(str(model_file)) == rounded_scores
    expected = SentencePieceProcessor(str(model_file)).encode(
        [text or "" for _, text in rows]
    )
    actual = count_tokens(corpus(spark, rows), rounded_scores).collect()
    assert [row.n_tokens for row in actual] == list(map(len, expected))


def test_counts_match_full_text_viterbi(spark, rows):
    rng = random.Random(1)
    pieces = [
        *" aeinost\n.",
        "  ",
        " t",
        "th",
        "the",
        " the",
        "in",
        "ing",
        "t\n",
        "xx",
        "日本",
    ]
    scores = {piece: -rng.randint(1, 9) for piece in pieces}
    unknown_score = min(scores.values()) - 10

    def run_viterbi(text: str | None) -> tuple[int, float]:
        text = " " + text.replace("▁", " ") if text else ""
        best = [(0, 0.0)]
        for end in range(1, len(text) + 1):
            starts = (i for i in range(max(0, end - 4), end) if text[i:end] in scores)
            candidates = [
                (best[i][0] + 1, best[i][1] + scores[text[i:end]]) for i in starts
            ]
            candidates.append(
                (best[-1][0] + len(text[end - 1].encode()), best[-1][1] + unknown_score)
            )
            best.append(max(candidates, key=lambda candidate: candidate[1]))
        return best[-1]

    actual = count_tokens(corpus(spark, rows), scores, trie_nodes=10).collect()
    assert [(row.n_tokens, row.log_probability) for row in actual] == [
        run_viterbi(t) for _, t in rows
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(
        build_suffix_scores({"a": -2, "b": -2, "ab": -3, "abc": -9, "c": -1}), -20
    )
    counts, scores = trie.look_up(["abc", "ab", "abé", "abc"])
    assert (list(counts), list(scores)) == ([2, 1, 3, 2], [-4, -3, -23, -4])
    assert len(trie) == 4


def test_merge_rank_scores_are_normalized_and_approximate_bpe_counts(spark, sample_dir):
    model_file = str(vocabulary_file("piece_bpe_32k.model"))
    assert sum(map(math.exp, read_piece_scores(model_file).values())) == pytest.approx(
        1
    )
    bpe_ids = SentencePieceProcessor(model_file=model_file).encode(
        read_texts(sample_dir)
    )
    total = (
        jobs.unigram_token_counts(spark, sample_dir).agg(F.sum("n_tokens")).first()[0]
    )
    assert total == pytest.approx(sum(map(len, bpe_ids)), rel=0.1)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_ids_offsets_and_round_trip(spark, rows, name):
    tokenizer = byte_bpe.load_bpe_tokenizer(vocabulary_file(name))
    reference = tiktoken_encoding(name)
    actual = byte_bpe.decode(
        byte_bpe.encode(corpus(spark, rows), tokenizer), tokenizer
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = row.text or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes, row.value) == (
            text,
            text.encode(),
            "mine",
        )


def test_decode_handles_character_split_across_windows(spark, tokenizer):
    ids = tokenizer.encode("a😀b").ids
    windows = [(ids[:2],), (ids[2:],), ([ids[0], None, -1, 10**6],), (None,)]
    decoded = byte_bpe.decode(
        spark.createDataFrame(windows, "token_ids array<int>"), tokenizer
    )
    head, tail, unknown, null = decoded.collect()
    assert (head.decoded_text, tail.decoded_text) == ("a�", "�b")
    assert head.decoded_bytes + tail.decoded_bytes == "a😀b".encode()
    assert (unknown.decoded_text, null.decoded_text) == ("a���", "")


def test_round_trip_digests_match_reference(spark, tmp_path):
    reference = tiktoken_encoding("byte_bpe_50k.tiktoken")
    actual = jobs.bpe_round_trip(
        spark, write_documents(tmp_path, EDGE_CASE_TEXTS)
    ).collect()
    for row, text in zip(actual, (text or "" for text in EDGE_CASE_TEXTS), strict=True):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        assert row[1:] == (len(ids), *digests, len(text))


@pytest.mark.parametrize("texts, tokens", [([], []), ([None], [0]), ([b"\xff"], [1])])
def test_handles_empty_input_null_text_and_invalid_utf8(
    spark, tokenizer, texts, tokens
):
    docs = spark.createDataFrame([(text,) for text in texts], "text binary")
    docs = docs.selectExpr("cast(text AS string) AS text")
    actual = count_tokens(byte_bpe.encode(docs, tokenizer), {" �": -1.0}).collect()
    assert (
        [len(row.token_ids) for row in actual]
        == [row.n_tokens for row in actual]
        == tokens
    )
