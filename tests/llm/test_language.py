"""Test language identification using held-out accuracy on synthetic languages."""

from itertools import combinations

import numpy as np
import pytest

from tests.builders import frame, values
from tests.llm.corpora import SYLLABLES, generate_text, texts, with_conflicting_columns
from wattloom.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_language,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(300 if lang == "en" else 30)
    ]
    edge_cases = [
        (None, "en"),
        ("", "de"),
        ("12 34", "digits"),
        (generate_text(0), None),
        (generate_text(0, 40, "ru"), "en"),
        *rows[:1] * 300,
    ]
    return with_conflicting_columns(frame(spark, rows + edge_cases, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return fit_language_model(labelled, sample_size=200)


def predict_languages(spark, model: LanguageModel, *documents: str | None) -> list:
    classified_df = texts(spark, enumerate(documents)).withColumn(
        "verdict", identify_language("text", model)
    )
    return [prediction for _, prediction in values(classified_df, "doc_id", "verdict")]


@pytest.mark.parametrize(
    ("count", "bits", "apart"),
    [(2, 1, 1), (4, 7, 4), (5, 15, 8), (16, 15, 8), (40, 63, 32)],
)
def test_codewords_have_equal_pairwise_hamming_distance(count, bits, apart):
    codebook = codewords(count)
    assert codebook.shape == (count, bits)
    assert {(left != right).sum() for left, right in combinations(codebook, 2)} == {
        apart
    }


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    uniform_model = LanguageModel("abcd", codebook, np.full((4, 7), 1 / 7), np.empty(0))
    assert (
        uniform_model.decode(5 * codebook[2] * (1 - 2 * np.eye(7))).argmax(axis=1) == 2
    ).all()

    # Flipping two bits makes the margins equidistant from two codewords, so only the bit weights can break the tie.
    flipped_bits = np.flatnonzero(codebook[1] != codebook[2])[:2]
    margins = 5 * codebook[2:3]
    reliability = np.ones((4, 7))
    margins[0, flipped_bits] *= -1
    reliability[2, flipped_bits] = 0.5
    weighted_model = LanguageModel(
        "abcd",
        codebook,
        reliability / reliability.sum(axis=1, keepdims=True),
        np.empty(0),
    )
    assert uniform_model.decode(margins)[0, 1] == pytest.approx(
        uniform_model.decode(margins)[0, 2]
    )
    assert weighted_model.decode(margins).argmax() == 2


def test_identifies_held_out_texts_regardless_of_case_and_punctuation(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    held_out = [generate_text(1000 + seed, 8, lang) for seed, lang in enumerate(labels)]
    predictions = predict_languages(spark, model, *held_out)
    assert [pred.language for pred in predictions] == labels
    assert not any(pred.rejected for pred in predictions)
    noisy_predictions = predict_languages(
        spark,
        model,
        *(text.upper().replace(" ", "!! — 42 ") for text in reversed(held_out)),
    )
    assert [pred.score for pred in reversed(noisy_predictions)] == pytest.approx(
        [pred.score for pred in predictions]
    )


def test_classifies_long_text_without_truncation(spark, model):
    assert (
        predict_languages(
            spark,
            model,
            f"{generate_text(1, 20_000)} {generate_text(2, 200_000, 'fr')}",
        )[0].language
        == "fr"
    )


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    *no_letters, unknown_script = predict_languages(
        spark, model, None, "", "12 – 34 €", "ქ"
    )
    assert set(no_letters) == {("und", 0.0, False, True)}
    assert (
        unknown_script.ambiguous
        and unknown_script.rejected
        and unknown_script.language in SYLLABLES
    )


def test_model_is_independent_of_partitioning(labelled, model):
    assert model.languages == sorted(SYLLABLES)
    np.testing.assert_array_equal(
        fit_language_model(labelled.repartition(7), sample_size=200).weights,
        model.weights,
    )


@pytest.mark.parametrize(
    ("rows", "language", "score"),
    [([], "und", 0.0), ([("some text", "en")], "en", 1.0)],
)
def test_empty_and_single_language_models_accept_text_with_letters(
    spark, rows, language, score
):
    model = fit_language_model(frame(spark, rows, LABELLED_SCHEMA))
    assert predict_languages(spark, model, "words", "") == [
        (language, score, False, False),
        ("und", 0.0, False, True),
    ]
