"""Test license matching against a brute-force comparison of passages and templates. The documents are synthetic."""

import random
import re
import textwrap

import pytest

from tests.builders import values
from tests.llm.corpora import generate_text, texts, uses_python_udf
from wattloom.llm.license_templates import COMMON_LICENSES
from wattloom.llm.licenses import MAX_TEMPLATE_CHARS, read_templates, scan_licenses


def bigrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_does_not_prune_valid_matches(spark, threshold):
    rng = random.Random(1)

    def add_noise(text: str) -> str:
        sampled_words = [
            word for word in re.findall(r"[^\W_]+", text) if rng.random() < 0.95
        ]
        return " ".join(
            sampled_words[rng.randrange(len(sampled_words) // 2 + 1) :]
        ) + " and so on" * rng.randrange(2)

    documents = [add_noise(text) for _, text in COMMON_LICENSES * 2]
    expected = []
    for doc_id, text in enumerate(documents):
        doc_bigrams = bigrams(text)
        scores = [
            (
                2
                * len(doc_bigrams & bigrams(t))
                / (len(doc_bigrams) + len(bigrams(t))),
                name,
            )
            for name, t in COMMON_LICENSES
        ]
        dice, name = min(scores, key=lambda score: (-score[0], score[1]))
        expected.append(
            (doc_id, name, dice) if dice >= threshold else (doc_id, None, 0.0)
        )
    assert any(dice == threshold for *_, dice in expected)
    result_df = scan_licenses(texts(spark, enumerate(documents)), threshold=threshold)
    assert values(result_df, "doc_id", "license", "dice") == expected
    assert not uses_python_udf(result_df)


def test_detects_notices_in_sentences_lines_and_comment_blocks(spark):
    mpl_notice = next(
        text
        for name, text in COMMON_LICENSES
        if name == "MPL-2.0" and "Source Code" in text
    )
    header = textwrap.fill(
        " ".join(mpl_notice.split()), 50, initial_indent=" * ", subsequent_indent=" * "
    )
    documents = [
        f"{generate_text(1)}. RELEASED under the MIT licence! {generate_text(2)}",
        f"{generate_text(3, 100_000)}\nLicensed under CC BY-NC 4.0\n© 2026 Someone. All rights reserved.",
        f"/* {generate_text(4)}\n *\n{header}\n */\n{generate_text(5)}",
        "The fishing license was released under the bridge. All rights are discussed.",
    ]
    assert values(
        scan_licenses(texts(spark, enumerate(documents))),
        "doc_id",
        "matches.license",
        "dice",
    ) == [
        (0, ["MIT"], 1.0),
        (1, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], 1.0),
        (2, ["MPL-2.0"], 1.0),
        (3, [], 0.0),
    ]


def test_handles_edge_case_rows_and_templates(spark):
    docs = texts(
        spark, [(1, None), (2, ""), (3, "word"), *[(None, "Own terms apply")] * 2]
    )
    result_df = scan_licenses(
        docs,
        [("b", "own terms apply"), ("a", "Own terms: apply"), ("c", "word"), ("d", "")],
    )
    assert values(result_df, "doc_id", "license") == [
        (None, "a"),
        (None, "a"),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert values(scan_licenses(docs, []), "matches") == [[]] * 5
    with pytest.raises(ValueError):
        scan_licenses(docs, [("huge", "a " * MAX_TEMPLATE_CHARS)])


def test_full_license_text_matches_template_despite_copyright_line(spark, tmp_path):
    paragraphs = [f"{generate_text(seed, 80, 'fr')}." for seed in range(12)]
    (tmp_path / "Own-1.0.txt").write_text("\n\n".join(paragraphs[:10]), "utf-8")
    (tmp_path / "Own-2.0.txt").write_text("\n\n".join(paragraphs[2:]), "utf-8")
    docs = texts(spark, [(1, "\n\n".join(["Copyright 2026 Someone", *paragraphs[2:]]))])
    assert values(scan_licenses(docs, read_templates(tmp_path)), "matches.license") == [
        ["Own-2.0"]
    ]


def test_detects_multi_paragraph_licenses_embedded_in_longer_text(spark):
    license_a, license_b = (
        "\n\n".join(f"{generate_text(seed, 60, lang)}." for seed in range(8))
        for lang in ("fr", "de")
    )
    filler = "\n\n".join(generate_text(seed, 100) for seed in range(40))
    documents = [
        f"{filler}\n\n{license_a}\n\n{filler}\n\n{license_b}",
        f"{filler}\n\n{license_a[: len(license_a) // 2]}",
    ]
    result_df = scan_licenses(
        texts(spark, enumerate(documents)), [("One", license_a), ("Other", license_b)]
    )
    assert values(result_df, "doc_id", "matches.license", "matches.passage") == [
        (0, ["One", "Other"], [license_a, license_b]),
        (1, [], []),
    ]
