"""Language identification with error-correcting output codes.

Each language has a codeword, and one logistic classifier over hashed byte n-grams predicts each bit. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2008): each bit's loss is weighted by its classifier's accuracy on the
language. The nearest codeword gives the prediction, which is flagged as ambiguous if the second nearest is close.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    explode,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from wattloom.llm.documents import map_texts, iter_chunks, struct_array, sanitize_text
from wattloom.llm.words import LETTERS, SPACE, TokenizedTexts, normalize_unicode

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 15
# Train on snippets of a few words so that the classifiers' logits are calibrated for short texts.
_SNIPPET_CHARS = 40
_MAX_EFFECTIVE_NGRAMS = _SNIPPET_CHARS * len(_NGRAM_ORDERS)
_STEPS, _BATCH, _LEARNING_RATE = 240, 512, 0.08


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` (+1 or -1) and ``reliability`` are indexed by (language, bit), ``weights`` by (n-gram bucket, bit).
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert rows of per-bit logits (log-odds that the bit is +1) to language probabilities."""
        losses = np.logaddexp(0, -logits) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, logits) @ (self.reliability * (self.codewords < 0)).T
        # Two codewords differ in half their bits, so twice the gap in mean loss is on the scale of one bit's log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(n_classes: int) -> np.ndarray:
    """Build ``n_classes`` rows of a Hadamard code with no constant or duplicate columns. Exhaustive up to five rows."""
    indices = np.arange(max(16, 1 << (n_classes - 1).bit_length()))
    rows = indices[np.argsort(np.bitwise_count(indices), kind="stable")][:n_classes]
    columns = np.unique(np.bitwise_count(indices[:, None] & rows) & 1, axis=0)
    return 1.0 - 2.0 * columns[columns.any(axis=1)].T


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    sample_size: int = 10_000,
    snippets_per_text: int = 6,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a language identifier on a class-balanced sample of at most ``sample_size`` rows of ``labelled_docs``.

    Each row contributes ``snippets_per_text`` short snippets, evenly spaced across its text. Rows are sampled by text
    hash and deduplicated, so the model is independent of row order and partitioning. Rows with a null label or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    docs = labelled_docs.select(
        col(label_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    snippets = _sample_snippets(
        docs.filter(col("label").isNotNull()), sample_size, snippets_per_text
    ).toArrow()
    snippets = snippets.sort_by([("label", "ascending"), ("snippet", "ascending")])
    languages, class_ids = np.unique(
        np.array(snippets["label"].to_pylist(), object), return_inverse=True
    )
    code_matrix = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            list(languages), code_matrix, code_matrix, np.zeros((1 << _BUCKET_BITS, 0))
        )

    examples = [
        ngrams
        for chunk in iter_chunks(snippets["snippet"].combine_chunks())
        for ngrams in _hash_ngrams(chunk)
    ]
    targets = code_matrix[class_ids]
    weights = _fit_bit_classifiers(examples, targets)
    is_correct = (
        np.array([weights[ngrams].sum(axis=0) for ngrams in examples]) * targets > 0
    )
    n_correct = np.array(
        [
            is_correct[class_ids == class_id].sum(axis=0) + 1
            for class_id in range(len(languages))
        ]
    )
    return LanguageModel(
        list(languages),
        code_matrix,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def identify_language(
    text: Column | str, model: LanguageModel, min_margin: float = 0.2
) -> Column:
    """Predict the language of the full ``text`` as a struct (language, score, ambiguous, rejected).

    ``score`` is the top language's probability, and the text is ``ambiguous`` if its margin over the second highest
    is below ``min_margin``. Ties are broken alphabetically. Texts with no letters, including null and empty texts,
    get ``und`` with score 0. These and ambiguous texts are ``rejected``. A model with no languages returns ``und`` for
    every text, but rejects only those with no letters. Each prediction depends only on that row's text.
    """

    def predict(texts: pa.Array) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Column 0 represents an undetermined language; column 1 is padding so a second-best score always exists.
        probs = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            logits = np.array(
                [
                    _compute_logits(ngrams, model.weights)
                    for ngrams in _hash_ngrams(texts)
                ]
            )
            probs[has_letters, 2:] = model.decode(logits[has_letters])
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        ambiguous = (top_prob > 0) & (top_prob - second_prob < min_margin)
        language = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        return struct_array(
            language=language,
            score=top_prob,
            ambiguous=ambiguous,
            rejected=ambiguous | ~has_letters,
        )

    return map_texts(
        predict,
        text,
        "struct<language: string, score: double, ambiguous: boolean, rejected: boolean>",
    )


def _sample_snippets(
    docs: DataFrame, sample_size: int, snippets_per_text: int
) -> DataFrame:
    label_counts = (
        docs.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(sample_size)
        .collect()
    )
    count_by_label = create_map(
        *(lit(value) for row in label_counts for value in row)
    ).cast("map<string, long>")
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    ranked = docs.withColumn("rank", uniform_hash * count_by_label[col("label")])
    eligible = ranked.filter(col("rank") * len(label_counts) < sample_size)
    max_offset = greatest(length("text") - _SNIPPET_CHARS, lit(0))
    starts = [
        (max_offset * ((i + 0.5) / snippets_per_text)).cast("int") + 1
        for i in range(snippets_per_text)
    ]
    snippets = array(*(substring("text", start, _SNIPPET_CHARS) for start in starts))
    sample = (
        eligible.select("rank", "label", snippets.alias("cut"))
        .distinct()
        .orderBy("rank", "label")
        .limit(sample_size)
    )
    return sample.select("label", explode("cut").alias("snippet")).filter(
        col("snippet").rlike(r"\p{L}")
    )


def _hash_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the hash buckets of each text's byte n-grams, computed over lower-cased, single-space-separated words."""
    words = TokenizedTexts(normalize_unicode(texts), LETTERS)
    keep_mask = words.bytes != SPACE
    keep_mask[words.ends] = True
    stream = np.concatenate([np.full(3, SPACE, np.uint8), words.bytes[keep_mask]])
    bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])[
        words.bounds
    ]
    byte_windows = np.ndarray(len(stream) - 3, ">u4", stream, strides=1).astype(
        np.uint32
    )
    for offset, boundary_mask in enumerate((0xFFFF, 0xFFFFFF)):
        byte_windows[bounds[:-1][words.counts > 0] + offset] &= boundary_mask
    buckets = np.empty((len(byte_windows), len(_NGRAM_ORDERS)), np.uint16)
    for column, order in enumerate(_NGRAM_ORDERS):
        buckets[:, column] = (
            byte_windows & (1 << 8 * order) - 1
        ) * 0x9E3779B1 >> 32 - _BUCKET_BITS
    return np.split(buckets.ravel(), len(_NGRAM_ORDERS) * bounds[1:-1])


def _compute_logits(ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute per-bit logits, length-normalised beyond a few words so that mixed-language texts stay ambiguous."""
    counts = np.bincount(ngrams)
    buckets = np.flatnonzero(counts > 0)
    return (
        counts[buckets]
        @ weights.take(buckets, axis=0)
        * (_MAX_EFFECTIVE_NGRAMS / max(len(ngrams), _MAX_EFFECTIVE_NGRAMS))
    )


def _fit_bit_classifiers(examples: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``targets``, using AdaGrad on seeded mini-batches."""
    weights = np.zeros((targets.shape[1], 1 << _BUCKET_BITS))
    squared_grad_sum = np.ones_like(weights)
    for batch in np.random.default_rng(0).integers(
        len(examples), size=(_STEPS, _BATCH)
    ):
        buckets, bucket_indices = np.unique(
            np.concatenate([examples[row] for row in batch]), return_inverse=True
        )
        row_indices = np.repeat(
            np.arange(_BATCH), [len(examples[row]) for row in batch]
        )
        for bit, labels in enumerate(targets[batch].T):
            logits = np.bincount(
                row_indices, weights[bit, buckets][bucket_indices], _BATCH
            )
            grad = np.bincount(
                bucket_indices,
                (labels * np.exp(-np.logaddexp(0, labels * logits)))[row_indices],
            )
            squared_grad_sum[bit, buckets] += grad**2
            weights[bit, buckets] += (
                _LEARNING_RATE * grad / np.sqrt(squared_grad_sum[bit, buckets])
            )
    return np.ascontiguousarray(weights.T)
