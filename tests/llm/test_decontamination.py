"""Test benchmark overlap against a brute-force sliding-window reference implementation."""

import random
import re

import pytest

from tests.builders import frame, values
from tests.llm.corpora import generate_text, texts, with_conflicting_columns, words
from wattloom.llm.decontamination import (
    OverlapRule,
    compute_benchmark_overlap,
    drop_contaminated,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_overlap(text: str | None, items: list[tuple], rule: OverlapRule) -> tuple:
    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(doc_words) - window_size + 1):
                passage = doc_words[start : start + window_size]
                matches = [
                    passage[j : j + shingle_size] == window[j : j + shingle_size]
                    for j in range(window_size - shingle_size + 1)
                ]
                if sum(matches) >= rule.containment * len(matches) - 1e-9:
                    hit_positions |= set(range(start, start + window_size))
                    matched_ids |= {item_id} - {None}
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        0 < len(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def create_benchmark_df(spark, items):
    return with_conflicting_columns(frame(spark, items, "item_id long, text string"))


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(window_words=8, shingle_words=2, containment=0.7)],
)
def test_overlap_matches_sliding_window_reference(spark, rule, monkeypatch):
    # An undersized filter must only affect performance, not correctness.
    monkeypatch.setattr("wattloom.llm.decontamination._MAX_FILTER_SLOTS", 4)
    rng = random.Random(1)
    passages = [words(rng, num_words) for num_words in (30, 14, 13, 12, 5, 4, 3, 2)]
    items = [
        *enumerate(map(" ".join, passages)),
        (8, "ÜBER"),
        (9, "la " * 14),
        (10, "?!"),
        (11, None),
    ]
    items += [
        (12, items[0][1]),
        (1, "Second text, same id"),
        (None, "an item without any id"),
        items[2],
    ]

    def sample_noisy_excerpt() -> list[str]:
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1]) :][
            : rng.choice([12, 13, 40])
        ]
        return [word if rng.random() < 0.97 else "x" for word in excerpt]

    bodies = [
        [
            *sample_noisy_excerpt(),
            *words(rng, rng.randrange(9)),
            *sample_noisy_excerpt(),
        ]
        for _ in range(40)
    ]
    documents = [rng.choice([" ", ", ", "\n_"]).join(body).title() for body in bodies]
    documents += [
        None,
        "",
        "...",
        "Über über",
        "la " * 20,
        "second TEXT same id",
        "An item - without any id.",
    ]
    overlap_df = compute_benchmark_overlap(
        texts(spark, enumerate(documents)), create_benchmark_df(spark, items), rule
    )
    assert values(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (doc_id, *reference_overlap(text, items, rule))
        for doc_id, text in enumerate(documents)
    ]


def test_five_percent_threshold_is_inclusive_and_applied_per_row(spark):
    item = generate_text(1, 13, "de")
    at_limit, below_limit, long_text = (
        f"{generate_text(2, num_words)} {item}" for num_words in (247, 248, 200_000)
    )
    docs = texts(
        spark,
        [
            (1, at_limit),
            (1, below_limit),
            (2, below_limit),
            (2, below_limit),
            (None, item),
            (None, None),
            (3, long_text),
        ],
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [(0, item)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, below_limit),
        (2, below_limit),
        (2, below_limit),
        (3, long_text),
    ]


def test_detects_passage_at_end_of_long_text(spark):
    item = generate_text(1, 20, "de")
    overlap_df = compute_benchmark_overlap(
        texts(spark, [(1, f"{generate_text(2, 200_000)} {item}")]),
        create_benchmark_df(spark, [(0, item)]),
    )
    assert values(overlap_df, "spans") == [[(200_000, 200_020)]]


def test_empty_benchmark_flags_no_documents(spark):
    overlap_df = compute_benchmark_overlap(
        texts(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert values(overlap_df, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]
