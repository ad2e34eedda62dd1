"""Test weighted MinHash collision rates against the exact generalised Jaccard similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.builders import frame, values
from tests.llm.corpora import generate_text, texts
from wattloom.llm.fingerprints import (
    estimate_jaccard,
    sample_terms,
    generate_salts,
    weighted_minhash,
)
from wattloom.llm.words import mix64

NUM_SAMPLES = 4096


def approx_proportion(proportion: float):
    return pytest.approx(
        proportion, abs=4 * math.sqrt(proportion * (1 - proportion) / NUM_SAMPLES)
    )


def test_collision_rate_approximates_weighted_jaccard(spark):
    pairs = [
        ("a a a a a a a a a b", "a b b b b b b b b b"),
        ("a " * 1000, "a " * 700),
        (
            generate_text(1, 3000),
            f"{generate_text(1, 2000)} {generate_text(2, 1000, 'de')}",
        ),
        (generate_text(1), generate_text(1, lang="ru")),
        (generate_text(3), " ".join(sorted(generate_text(3).split()))),
    ]
    signatures = [
        weighted_minhash(column, NUM_SAMPLES).alias(f"{column}_samples")
        for column in ("one", "other")
    ]
    signatures_df = frame(spark, pairs, "one string, other string").select(
        "*", *signatures
    )
    for left, right, estimate in signatures_df.select(
        "one", "other", estimate_jaccard("one_samples", "other_samples")
    ).collect():
        left_counts = Counter(left.split())
        right_counts = Counter(right.split())
        assert estimate == approx_proportion(
            (left_counts & right_counts).total() / (left_counts | right_counts).total()
        )


def test_supports_arbitrary_positive_weights():
    terms = mix64(np.arange(1, 31, dtype=np.uint64))
    salts = generate_salts(NUM_SAMPLES)
    left, right = np.random.default_rng(1).lognormal(-1, 1, (2, 30))
    collisions = sample_terms(terms, left, salts) == sample_terms(terms, right, salts)
    assert collisions.mean() == approx_proportion(
        np.minimum(left, right).sum() / np.maximum(left, right).sum()
    )


def test_fingerprint_depends_only_on_full_bag_of_words(spark):
    long_text = generate_text(1, 200_000)
    documents = [
        None,
        "",
        "?! …",
        "Été chaud",
        "chaud, été",
        long_text,
        long_text,
        f"{long_text} {'tail ' * 100_000}",
        "Été chaud",
    ]
    fingerprints_df = texts(spark, enumerate(documents)).withColumn(
        "fingerprint", weighted_minhash("text")
    )
    fingerprints = [
        fingerprint
        for _, fingerprint in values(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
        7,
        3,
    ]
    assert fingerprints[0] == bytes(256)
    assert texts(spark, []).select(weighted_minhash("text")).collect() == []
