"""Test SimHash grouping against a bitwise reference implementation and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.builders import frame, values
from tests.llm.corpora import generate_text, texts
from wattloom.llm.components import connected_components
from wattloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    pair_tiles,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_pairwise_comparison(spark):
    near_duplicates = [
        f"{generate_text(seed % 4, 400)} {generate_text(seed, seed % 9)}"
        for seed in range(80)
    ]
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "One",
        "one",
        "ÄB  c",
        "äb c",
        "a b c",
        "a\nb\r\nC",
        generate_text(1, 40_000),
    ]
    rows = list(enumerate(near_duplicates + edge_cases))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_components(fingerprints, edges)
    assert any(
        distance(fingerprints[doc_id], fingerprints[component_ids[doc_id]]) > 2
        for doc_id in fingerprints
    ), "some links must be chains"

    actual = find_near_duplicate_groups(texts(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_skewed_bucket_preserves_connectivity_across_tiles(spark, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    perturbed = (
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(400)
    )
    fingerprints = sorted({value - 2**64 * (value >> 63) for value in perturbed})
    df = frame(spark, zip(fingerprints), "fingerprint long")
    expected = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= radius
    ]
    actual = link_fingerprints(df, radius, tile_size=16).collect()
    assert reference_components(fingerprints, actual) == reference_components(
        fingerprints, expected
    )


def test_tile_pairs_respect_size_limit_and_popcount_radius(spark):
    pairs = pair_tiles(
        spark.range(1024).select(col("id").alias("fingerprint")), 2, 64
    ).collect()
    assert {pair.right[0].bit_count() - pair.left[0].bit_count() for pair in pairs} == {
        0,
        1,
        2,
    }
    assert max(len(tile) for pair in pairs for tile in pair) <= 64


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    groups = connected_components(frame(spark, edges, "a long, b long")).groupBy(
        "component"
    )
    assert values(
        groups.agg(F.min("node").alias("first"), count("*").alias("size")),
        "first",
        "size",
    ) == [
        (0, 201),
        (1000, 200),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed) for seed in range(4))
    docs_df = texts(
        spark,
        [
            (5, a),
            (5, a),
            (None, a),
            (9, a),
            (None, b),
            (None, b),
            (7, c),
            (7, d),
            (8, None),
            (3, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, b),
        (3, ""),
        (5, a),
        *sorted([(7, c), (7, d)]),
    ]


def test_grouping_preserves_duplicate_rows_and_null_ids(spark):
    docs_df = texts(spark, [(5, "a"), (5, "a"), (None, "a"), (None, "b")])
    assert values(find_near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
    ]
