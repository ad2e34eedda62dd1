"""Test segments against brute-force search and toxicity scores on held-out texts. The insults are made-up words."""

import random
from itertools import combinations_with_replacement

import pytest

from tests.builders import frame, values
from tests.llm.corpora import generate_text, texts, with_conflicting_columns, words
from wattloom.llm.segments import find_maximal_segments
from wattloom.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["zorblax", "grümpfel", "snarvik", "plodzy"]
LABELS_SCHEMA = "doc_id long, toxic int"


def brute_force_segments(scores: list[float], start: int, end: int) -> list[tuple]:
    bounds = combinations_with_replacement(range(start, end), 2)
    candidates = [
        (sum(scores[first : last + 1]), first, last) for first, last in bounds
    ]
    score, first, last = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    best_segment = (first, last, pytest.approx(score))
    return [
        *brute_force_segments(scores, start, first),
        best_segment,
        *brute_force_segments(scores, last + 1, end),
    ]


def generate_toxic_text(seed: int, word_count: int = 150) -> str:
    rng = random.Random(seed)
    tokens = words(rng, word_count)
    for position in rng.sample(range(word_count), 3):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 8 == 0 else generate_text(seed, 150))
        for seed in range(400)
    ]
    # A third of the examples are near-duplicates of one toxic text whose vocabulary appears in no non-toxic example.
    rows += [
        (8 * seed, f"{generate_text(0, 150, 'de')} {INSULTS[0]} {INSULTS[1]} {seed}")
        for seed in range(50, 250)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (8, 0),
        (1, None),
        (None, 1),
        (-1, 1),
        (-2, 0),
    ]
    docs_df = texts(
        spark, [*rows, rows[8], (-1, None), (-2, ""), (None, generate_text(1))]
    )
    return fit_toxicity(
        docs_df, with_conflicting_columns(frame(spark, labels, LABELS_SCHEMA))
    )


def score_texts(spark, model, *documents: str | None) -> list[tuple]:
    scored_df = score_toxicity(texts(spark, enumerate(documents)), model)
    return [row[1:] for row in values(scored_df, "doc_id", "score", "passages")]


def test_segments_match_brute_force_search():
    rng = random.Random(1)
    for _ in range(200):
        scores = [
            rng.uniform(0.1, 4) if rng.random() < 0.3 else -0.9 for _ in range(40)
        ]
        positive_scores = [
            (position, score) for position, score in enumerate(scores) if score > 0
        ]
        assert find_maximal_segments(positive_scores, -0.9) == brute_force_segments(
            scores, 0, len(scores)
        )


def test_classifies_held_out_texts(spark, model):
    held_out = [
        (
            generate_toxic_text(seed, 30 * (seed % 20 + 1))
            if seed % 2
            else generate_text(seed, 300)
        )
        for seed in range(1000, 1100)
    ]
    assert [score >= 0.5 for score, _ in score_texts(spark, model, *held_out)] == [
        False,
        True,
    ] * 50


def test_near_duplicate_examples_do_not_make_neutral_words_toxic(spark, model):
    assert score_texts(spark, model, generate_text(1, 300, "de"))[0][0] < 0.5


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorblax and “grümpfel” plodzy", "SNARVIKS, plodzy zorblax"]
    text = f"🙂 é {generate_text(1, 100_000)} {passages[0]} {generate_text(2, 100_000)}: {passages[1]}"
    _, (score, detected) = score_texts(spark, model, "ü" * 9, text)
    assert score > 0.5
    assert [text[passage.start : passage.end] for passage in detected] == passages
    assert all(0 <= passage.p_value <= 0.05 for passage in detected)


def test_passage_p_value_increases_with_text_length(spark, model):
    short, long = (
        passages[0]
        for _, passages in score_texts(
            spark, model, *(f"{generate_text(1, n)} zorblax" for n in (10, 1000))
        )
    )
    assert short.log_odds == long.log_odds and short.p_value < long.p_value


def test_null_and_empty_texts_score_same_as_non_toxic_text(spark, model):
    actual = values(
        score_toxicity(
            texts(spark, [(1, None), (1, ""), (None, generate_text(1))]), model
        ),
        "score",
        "passages",
    )
    assert actual == [(actual[0][0], [])] * 3 and 0 < actual[0][0] < 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    model = fit_toxicity(
        texts(spark, [(1, generate_text(1))]), frame(spark, labels, LABELS_SCHEMA)
    )
    ((score, passages),) = score_texts(spark, model, generate_toxic_text(1))
    assert score < 0.5 and passages == []
