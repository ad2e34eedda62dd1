"""Test detection rules against reference regexes and inferred formats on unseen keys. All credentials are fake."""

import math
import random
import re
import string

import pytest

from tests.builders import frame, values
from tests.llm.corpora import generate_text, texts, words
from wattloom.llm.automata import infer_automaton
from wattloom.llm.secrets import (
    TOKEN_LAYOUTS,
    find_secrets,
    infer_formats,
    label_tokens,
    redact_secrets,
)

HEX_DIGITS = "0123456789abcdef"
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits


def key(seed: int, prefix: str, alphabet: str, length: int) -> str:
    return prefix + "".join(
        random.Random(f"{prefix}{seed}").choices(alphabet, k=length)
    )


def generate_long_word(seed: int) -> str:
    return "".join(words(random.Random(seed), 9))


@pytest.fixture(scope="module")
def formats(spark):
    def generate_document(seed: int) -> str:
        keys = (
            key(seed, "AKIA", UPPER_ALPHANUMERIC, 16),
            key(seed, "", HEX_DIGITS, 40),
            key(seed, "acme_", UPPER_ALPHANUMERIC, 24),
        )
        return "{} {} {} sha {} token: {}".format(
            generate_text(seed), generate_long_word(seed), *keys
        )

    return infer_formats(
        label_tokens(
            texts(
                spark,
                [
                    (None, None),
                    *((seed, generate_document(seed)) for seed in range(60)),
                ],
            )
        )
    )


def collect_secret_spans(spark, formats, *documents: str | None) -> list[list[tuple]]:
    scanned_df = texts(spark, enumerate(documents)).withColumn(
        "found", find_secrets("text", formats)
    )
    return [
        [span[:3] for span in spans]
        for _, spans in values(scanned_df, "doc_id", "found")
    ]


def test_automaton_models_prefix_as_chain_and_random_body_as_loop():
    automaton = infer_automaton(
        key(seed, "key_", HEX_DIGITS, 30) for seed in range(200)
    )
    assert len(automaton.states) == 5
    assert all(
        sum(2**log_prob for _, log_prob in state.values()) == pytest.approx(1)
        for state in automaton.states
    )
    assert automaton.log_likelihood(key(999, "key_", HEX_DIGITS, 30)) == pytest.approx(
        -126, abs=3
    )
    assert (
        automaton.log_likelihood(key(999, "kez_", HEX_DIGITS, 30))
        == automaton.log_likelihood("key_xyz")
        == -math.inf
    )


def test_automaton_distinguishes_formats_with_same_label():
    layouts = [("x-", string.digits, 20), ("y-", string.ascii_uppercase, 20)]
    automaton = infer_automaton(
        key(seed, *layout) for seed in range(2000) for layout in layouts
    )
    assert all(
        automaton.log_likelihood(key(-1, *layout)) > -math.inf for layout in layouts
    )
    assert (
        automaton.log_likelihood(key(-1, "x-", string.ascii_uppercase, 20)) == -math.inf
    )


def test_rule_spans_match_reference_regexes(spark, formats):
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n",
        "AKIA",
        "XY12ZZ",
        HEX_DIGITS,
        "a.b",
    ]
    rng = random.Random(1)
    documents = [
        None,
        "",
        "token=secret = abcdefghij",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    expected = [
        [
            (kind, *match.span(1))
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        for text in documents
    ]
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = [
        [span for span in spans if "like" not in span[0]]
        for spans in collect_secret_spans(spark, formats, *documents)
    ]
    assert actual == [sorted(spans, key=lambda span: span[1]) for spans in expected]


def test_detects_unseen_keys_by_format_alone(spark, formats):
    layouts = {
        "assign": ("acme_", UPPER_ALPHANUMERIC, 24),
        "hex": ("", HEX_DIGITS, 30),
        **TOKEN_LAYOUTS,
    }
    unseen_keys = [
        (kind, key(seed, *layout))
        for kind, layout in layouts.items()
        for seed in range(100, 150)
    ]
    actual = collect_secret_spans(
        spark, formats, *(f"é {secret}." for _, secret in unseen_keys)
    )
    correct = [
        spans == [(f"like_{kind}", 2, 2 + len(secret))]
        for (kind, secret), spans in zip(unseen_keys, actual)
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_key_in_url_yields_one_span_excluding_surrounding_path(spark, formats):
    token = key(100, *TOKEN_LAYOUTS["github"])
    digest = key(100, "", HEX_DIGITS, 40)
    urls = [
        f"https://example.org/hooks/{secret}/deliveries"
        for secret in (token, digest, generate_long_word(100))
    ]
    assert collect_secret_spans(spark, formats, *urls) == [
        [("like_github", 26, 66)],
        [("hex", 26, 66)],
        [],
    ]


def test_long_non_secret_tokens_are_not_flagged(spark, formats):
    numbers = [key(seed, "", string.digits, 16 + seed % 10) for seed in range(200)]
    long_words = [
        case_fn(generate_long_word(seed))
        for seed in range(100, 200)
        for case_fn in (str.lower, str.upper, str.title)
    ]
    phrases = [
        "ASIAN_DEVELOPMENT_BANK",
        "/usr/share/common-licenses",
        "state-of-the-art-methods",
        "-" * 40,
    ]
    assert not any(
        collect_secret_spans(spark, formats, *numbers, *long_words, *phrases)
    )


def test_redaction_replaces_only_secrets(spark, formats):
    digest = key(1, "", HEX_DIGITS, 40)
    long_text = generate_text(1, 200_000)
    rows = [
        (1, f'🙂 token = "{digest}.x" and {digest}'),
        (2, None),
        (3, ""),
        *[(None, f"{long_text} {digest}")] * 2,
    ]
    redacted_df = texts(spark, rows).withColumn(
        "text", redact_secrets("text", formats, placeholder="*")
    )
    assert values(redacted_df, "doc_id", "text") == [
        *[(None, f"{long_text} *")] * 2,
        (1, '🙂 token = "*" and *'),
        (2, None),
        (3, ""),
    ]


def test_rules_apply_without_training_examples(spark):
    formats = infer_formats(
        frame(spark, [("hex", None), (None, None)], "kind string, value string"),
        known={},
    )
    assert collect_secret_spans(
        spark, formats, f"password=hunter22 {generate_long_word(1)}"
    ) == [[("assign", 9, 17)]]
