"""Tests for circulant MinHash and near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    read_texts,
    run_reference_query,
    words,
    write_documents,
)
from tests.support import assert_tables_equal, collect_sorted_rows
from tillbook.llm import jobs, near_duplicates
from tillbook.llm.minhash import CirculantMinHash, compute_signature
from tillbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillbook.scratch import checkpoint


def make_single_edit_text(variant_id: int, length: int, spacing: int) -> str:
    """Generate a text with a variant-specific word substituted at one of a few positions."""
    edited = words(length, length)
    edited[4 + variant_id * spacing % 30] = f"own{variant_id}"
    return " ".join(edited)


def make_near_threshold_texts() -> list[str]:
    """Generate text clusters near the similarity threshold, so LSH buckets span components."""
    rng, texts = random.Random(0), []
    for cluster_id in range(6):
        versions = [words(cluster_id, 50)]
        for _ in range(40):
            edited = list(rng.choice(versions))
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(5)}"
            versions.append(
                edited[rng.randrange(3) :] + words(rng.random(), rng.randrange(6))
            )
        texts += map(" ".join, versions)
    texts += [make_single_edit_text(n, 60, spacing=3) for n in range(60)]
    base_words = words(10, 400)
    texts += [" ".join(base_words[i : i + 74]) for i in range(0, 300, 10)]
    # A Jaccard similarity of 30/40 shingles is exactly the threshold; 30/41 is just below it.
    texts += [
        " ".join(words(seed, n)) for seed, n in ((11, 34), (11, 44), (12, 34), (12, 45))
    ]
    texts += [
        "a b",
        "A\tB ",
        "b a",
        "a b c d e",
        "É",
        "é",
        "z " * 9,
        "z " * 5,
        "z " * 4,
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs_reference(spark, sample_dir, tmp_path):
    texts = [
        *make_near_threshold_texts(),
        *read_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_documents(tmp_path, texts)
    expected = run_reference_query(data_dir, "near_duplicate_groups")
    assert_tables_equal(jobs.near_duplicate_groups(spark, data_dir), expected)


def test_hot_buckets_scale_linearly_and_edge_cases_are_deduplicated(
    large_spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pairs = checkpoint(pairs)
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    rows = [(n, generate_text(0)) for n in range(300)]
    rows += [(n, f"{generate_text(1)} copy {n}") for n in range(300, 600)]
    rows += [(n, f"{generate_text(2)} {generate_text(n, 16)}") for n in range(600, 900)]
    rows += [
        (None, generate_text(0)),
        (None, generate_text(4)),
        (None, generate_text(4) + " more"),
        (0, generate_text(0)),
    ]
    rows += [(900, None), (900, None), (901, ""), (5, generate_text(5))]
    # Texts edited at the same position match; all other pairs fall just below the threshold.
    rows += [(n, make_single_edit_text(n, 70, spacing=10)) for n in range(902, 1202)]
    docs = corpus(large_spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "row_key") == [
        (n, "mine") for n in (0, 5, 300, *range(600, 905), None)
    ]
    assert sum(pair_counts) < 5 * len(rows)


def test_empty_corpus(spark):
    groups = find_near_duplicates(corpus(spark, []))
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert groups.collect() == []


def test_signature_values_are_minima_under_circular_shifts():
    minhash = CirculantMinHash(bands=3)
    initial_permutation, shifts = minhash.permutations()
    shingles = minhash.shingle_set(generate_text(0, 3000).encode())
    positions = initial_permutation[
        shingles // np.uint64(2**64 // len(initial_permutation))
    ]
    expected = [np.roll(shifts[:, 0], -shift)[positions].min() for shift in range(12)]
    assert list(compute_signature(shingles, initial_permutation, shifts)) == expected


def test_band_collision_rate_matches_independent_permutations():
    minhash = CirculantMinHash()
    permutations = minhash.permutations()

    def make_signature(seed: int, count: int) -> np.ndarray:
        return compute_signature(
            minhash.shingle_set(" ".join(words(seed, count)).encode()), *permutations
        )

    matches = np.array(
        [make_signature(seed, 34) == make_signature(seed, 44) for seed in range(500)]
    )
    band_matches = matches.reshape(500, minhash.band_rows, minhash.bands).all(axis=1)
    assert (matches.mean(), band_matches.mean()) == pytest.approx(
        (0.75, 0.75**4), abs=0.015
    )
    assert band_matches.any(axis=1).all()
