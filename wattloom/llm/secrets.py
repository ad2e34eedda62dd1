"""Secret detection using formats inferred from labelled credentials.

Three regex rules match easily identified credentials, such as the value after ``token =``. These matches serve as
labelled examples from which state merging infers one probabilistic automaton per kind. Each long token is then
scored by its log-likelihood ratio between a format and a background model of ordinary text, which detects the same
kinds of key without relying on the surrounding context.
"""

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from wattloom.llm.automata import Automaton, infer_automaton
from wattloom.llm.documents import map_texts
from wattloom.sources.scratch import materialized

# Maps each kind to (regex capturing the secret, minimum secret length). Ties are reported in this order.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{16,})"
# Slashes and plus signs are part of a Base64 key, but act as delimiters in a URL.
_CANDIDATE_PART_PATTERN = re.compile(r"[A-Za-z0-9_-]{16,}")

# Log-likelihood ratio threshold in bits. At most 1 in 16 million ordinary tokens reaches it for a given format.
MIN_BITS = 24.0

# Published layouts of widely used access tokens: prefix, alphabet and length of the random part.
_BASE62 = string.ascii_letters + string.digits
TOKEN_LAYOUTS = {
    "github": ("ghp_", _BASE62, 36),
    "gitlab": ("glpat-", _BASE62 + "_-", 20),
    "google": ("AIza", _BASE62 + "_-", 35),
    "npm": ("npm_", _BASE62, 36),
    "session_access": ("ASIA", string.ascii_uppercase + string.digits, 16),
    "stripe": ("sk_live_", _BASE62, 24),
}

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_- ",
)
_PRIOR_COUNT = 100
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bits": pa.float64(),
        "match_start": pa.int64(),
    }
)
_TOKEN_TYPE = pa.struct({"kind": pa.string(), "value": pa.string()})


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per secret kind, plus a background model of log2 character transition probabilities."""

    automata: Mapping[str, Automaton]
    ordinary: np.ndarray

    def best(self, token: str) -> tuple[float, str]:
        """Return (log2 likelihood ratio against the background model, kind) for the best format for ``token``."""
        scores = (
            (automaton.log_likelihood(token), kind)
            for kind, automaton in self.automata.items()
        )
        log_likelihood, kind = max(scores, default=(-math.inf, ""))
        codes = np.frombuffer(f" {token} ".encode(), np.uint8)
        return log_likelihood - self.ordinary[codes[:-1], codes[1:]].sum(), kind


def generate_token_examples(count: int = 200) -> dict[str, list[str]]:
    """Generate seeded random tokens for each of ``TOKEN_LAYOUTS``, to learn formats with no labels in the corpus."""
    rng = random.Random(0)
    return {
        kind: [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]
        for kind, (prefix, alphabet, length) in TOKEN_LAYOUTS.items()
    }


def label_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return (kind, value) rows for rule-matched secrets, plus rows with a null kind for all other long tokens."""

    def label_batch(texts: pa.Array) -> pa.Array:
        token_sets = (
            {(kind, text[start:end]) for kind, start, end, _ in spans}
            for text, spans in _iter_matches(texts)
        )
        return pa.array(map(list, token_sets), pa.list_(_TOKEN_TYPE))

    tokens = map_texts(
        label_batch, text_col, "array<struct<kind: string, value: string>>"
    )
    return docs.select(tokens.alias("tokens")).select(inline("tokens"))


def infer_formats(
    tokens: DataFrame,
    known: Mapping[str, Sequence[str]] | None = None,
    *,
    min_examples: int = 8,
    max_examples: int = 500,
    max_length: int = 200,
) -> SecretFormats:
    """Infer secret formats from labelled ``tokens`` (kind, value) and the ``known`` examples for each kind.

    For each kind, up to ``max_examples`` distinct values of at most ``max_length`` characters are sampled by hash.
    Kinds with fewer than ``min_examples`` are skipped. The background model is fitted on all distinct unlabelled
    values. Null values are ignored. ``known`` defaults to :func:`generate_token_examples`.
    """
    with materialized(
        tokens.select("kind", "value").filter("value IS NOT NULL").distinct()
    ) as distinct_tokens:
        row_num = row_number().over(
            Window.partitionBy("kind").orderBy(xxhash64("value"), "value")
        )
        labelled = distinct_tokens.filter(
            col("kind").isNotNull() & (F.length("value") <= max_length)
        )
        sample = (
            labelled.withColumn("place", row_num)
            .filter(col("place") <= max_examples)
            .drop("place")
            .collect()
        )
        bigrams = regexp_extract_all(
            concat(lit(" "), "value", lit(" ")), lit(r"(?=(\p{ASCII}{2}))")
        )
        bigram_counts = (
            distinct_tokens.filter("kind IS NULL")
            .select(explode(bigrams))
            .groupBy("col")
            .count()
            .collect()
        )

    examples = defaultdict(list)
    for kind, value in sample:
        examples[kind].append(value)
    for kind, values in (generate_token_examples() if known is None else known).items():
        examples[kind] += values
    automata = {
        kind: infer_automaton(values)
        for kind, values in examples.items()
        if len(values) >= min_examples
    }
    return SecretFormats(automata, _fit_background_model(bigram_counts))


def find_secrets(
    text: Column | str, formats: SecretFormats, min_bits: float = MIN_BITS
) -> Column:
    """Scan the full ``text`` for secrets (kind, start, end, bits, match_start), ordered by start and then by rule.

    Offsets are zero-based code points with an exclusive end. ``match_start`` is the start of the full match, which
    for an assignment is the variable name. ``bits`` is the log2 likelihood ratio of the best format against the
    background model. All rule matches are reported. Any other token of 16 or more characters is reported as
    ``like_<kind>`` if it scores at least ``min_bits``; otherwise its path segments are checked in the same way.
    Null and empty texts have no secrets. Each row is scanned independently, including duplicates.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        secret_spans = [
            list(_score_spans(text, spans, formats, min_bits))
            for text, spans in _iter_matches(texts)
        ]
        return pa.array(secret_spans, pa.list_(_SPAN_TYPE))

    return map_texts(
        scan_batch,
        text,
        "array<struct<kind: string, start: long, end: long, bits: double, match_start: long>>",
    )


def redact_secrets(
    text: Column | str,
    formats: SecretFormats,
    min_bits: float = MIN_BITS,
    placeholder: str = "[REDACTED]",
) -> Column:
    """Replace each secret detected by :func:`find_secrets` with ``placeholder``, merging overlapping spans.

    Texts without secrets, including null and empty texts, are returned unchanged.
    """

    def redact_text(text: str, spans: list[tuple]) -> str | None:
        clean_parts, cursor = [], 0
        for _, start, end, *_ in _score_spans(text, spans, formats, min_bits):
            if start >= cursor:
                clean_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*clean_parts, text[cursor:]]) if clean_parts else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(starmap(redact_text, _iter_matches(texts)), pa.string())

    return coalesce(map_texts(redact_batch, text, "string"), text)


def _score_spans(
    text: str, spans: list[tuple], formats: SecretFormats, min_bits: float
) -> Iterator[tuple]:
    covered_end = 0
    for kind, start, end, match_start in spans:
        bits, best_kind = formats.best(text[start:end])
        if kind or (bits >= min_bits and end > covered_end):
            covered_end = max(covered_end, end)
            yield kind or f"like_{best_kind}", start, end, bits, match_start


def _iter_matches(texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with spans (kind, start, end, match_start) for rule matches and candidates they don't cover."""
    spans_by_row = [[] for _ in texts]
    strings = texts.to_pylist()
    for kind, (pattern, min_length) in (
        RULES | {None: (_CANDIDATE_PATTERN, 0)}
    ).items():
        # Prefilter with Arrow, which rules out most texts at a fraction of the cost of Python's regex engine.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, strings[row], re.ASCII)
            spans_by_row[row] += [
                (kind, *match.span(1), match.start())
                for match in matches
                if len(match[1]) >= min_length
            ]
    for text, spans in zip(strings, spans_by_row):
        candidates = [(start, end) for kind, start, end, _ in spans if not kind]
        parts = (
            part
            for candidate in candidates
            for part in _CANDIDATE_PART_PATTERN.finditer(text, *candidate)
        )
        spans += [(None, *part.span(), part.start()) for part in parts]
        filtered_spans, covered_end = [], 0
        for kind, start, end, match_start in sorted(
            dict.fromkeys(spans), key=lambda span: span[1]
        ):
            if kind or end > covered_end:
                filtered_spans.append((kind, start, end, match_start))
            if kind:
                covered_end = max(covered_end, end)
        yield text, filtered_spans


def _fit_background_model(bigram_counts: Sequence[tuple[str, int]]) -> np.ndarray:
    """Fit a Markov chain over ASCII, smoothed with a prior that favours transitions within a character class."""
    counts = np.full((128, 128), 0.1 * _PRIOR_COUNT / sum(map(len, _CHARACTER_CLASSES)))
    for char_class in _CHARACTER_CLASSES:
        codes = list(char_class.encode())
        counts[np.ix_(codes, codes)] += _PRIOR_COUNT / len(codes)
    for bigram, count in bigram_counts:
        counts[tuple(bigram.encode())] += count
    return np.log2(counts / counts.sum(axis=1, keepdims=True))
