"""Detect toxic passages as maximal-scoring segments of word log-odds, calibrated with extreme-value statistics.

Each word's log-odds of toxic versus clean text is estimated from labelled documents with an informative Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). Words with no significant association with toxic text share a small negative score,
so the cumulative score drifts down and rises only in toxic passages, regardless of document length. In clean text
of n words, the number of segments scoring s or more is Poisson with mean K·n·exp(-λs) (Karlin and Altschul, 1990).
This gives each passage a p-value, and the p-values are combined into a document score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
    xxhash64,
)

from wattloom.llm.documents import map_texts, iter_chunks, struct_array, sanitize_text
from wattloom.llm.segments import find_maximal_segments
from wattloom.llm.words import TokenizedTexts, normalize_unicode, mix64
from wattloom.sources.scratch import materialize, materialized

# Words with too little training data fall back to their stem, a byte prefix shared by their inflections.
_STEM_BYTES = 5
_BANDS = 6
_PRIOR_SEGMENTS = 5
_RIDGE = 0.1
_SEGMENT = pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})
_SCAN_SCHEMA = "struct<n_words: long, segments: array<struct<start: long, end: long, log_odds: double>>>"


@dataclass(frozen=True)
class LexiconRule:
    """Selection criteria for the lexicon of toxic words and stems.

    ``prior_share`` is the weight of the Dirichlet prior as a fraction of the training word count. A term needs smoothed
    log-odds of at least ``min_log_odds`` and a log-likelihood ratio of at least ``min_evidence``, whose default about
    1 in 100,000 terms reaches by chance. The model is sent to every task, so it keeps only the top ``max_terms`` terms
    by log-likelihood ratio.
    """

    prior_share: float = 0.01
    min_log_odds: float = 2.5
    min_evidence: float = 9.0
    max_terms: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of toxic words and stems with their log-odds. All other words score ``drift``.

    ``rate`` and ``decay`` are K and λ. ``intercept`` and ``slope`` map a document's combined p-values to log-odds.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    drift: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rule: LexiconRule = LexiconRule(),
    *,
    max_examples: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels``, sampling up to ``max_examples`` by hash.

    Duplicates and near-duplicates with the same label count once; otherwise all of their words would appear typical
    of that label. Rows with a null label or id are ignored, and conflicting labels resolve to toxic. If either class
    has no examples, the lexicon is empty and all texts get the same score.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    with materialized(
        _deduplicate_examples(texts.join(broadcast(sample), "id"))
    ) as deduplicated_labels:
        examples = texts.join(broadcast(deduplicated_labels), "id")
        model = _fit_lexicon(examples, rule)
        with materialized(
            examples.select("toxic", _scan_segments("text", model).alias("scan"))
        ) as scans:
            return _fit_platt_scaling(
                scans, _fit_gumbel_tail(scans.filter("NOT toxic"), model)
            )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    significance: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, score, passages) for each row of ``docs``, where ``score`` is the probability that it is toxic.

    ``passages`` (start, end, log_odds, p_value) lists the segments with a p-value of at most ``significance``. Offsets
    are zero-based code points, end exclusive. Null and empty texts have no passages and score the same as any text
    without toxic words. Long texts are not truncated. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    scans = docs.select(id_col, _scan_segments(text_col, model).alias("scan"))
    passages = transform(
        "scan.segments",
        lambda segment: segment.withField("p_value", exp(_log_p_value(segment, model))),
    )
    return scans.select(
        id_col,
        (
            1 / (1 + exp(-model.intercept - model.slope * _combine_p_values(model)))
        ).alias("score"),
        F.filter(passages, lambda passage: passage.p_value <= significance).alias(
            "passages"
        ),
    )


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem hashes (always odd) and whole-word hashes (always even)."""
    return (words.hashes(_STEM_BYTES) | 1).view(np.int64), (words.hashes() << 1).view(
        np.int64
    )


def _scan_segments(text_col: str, model: ToxicityModel) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(normalize_unicode(texts))
        scores = _word_scores(words, model)
        toxic_indices = np.flatnonzero(scores)
        segments = [[] for _ in texts]
        text_indices, group_starts = np.unique(
            words.owners[toxic_indices], return_index=True
        )
        continuation_bytes = np.flatnonzero(words.bytes >> 6 == 0b10)
        for text_index, word_indices in zip(
            text_indices, np.split(toxic_indices, group_starts[1:])
        ):
            for first, last, score in find_maximal_segments(
                zip(word_indices.tolist(), scores[word_indices].tolist()), model.drift
            ):
                offsets = np.array(
                    [
                        words.text_starts[text_index],
                        words.starts[first],
                        words.ends[last],
                    ]
                )
                text_start, start, end = offsets - np.searchsorted(
                    continuation_bytes, offsets
                )
                segments[text_index].append(
                    (start - text_start, end - text_start, score)
                )
        return struct_array(
            n_words=words.counts, segments=pa.array(segments, pa.list_(_SEGMENT))
        )

    return map_texts(scan_batch, text_col, _SCAN_SCHEMA)


def _word_scores(words: TokenizedTexts, model: ToxicityModel) -> np.ndarray:
    """Look up each word's log-odds, falling back to its stem's log-odds and then to 0."""
    scores = np.zeros(len(words.starts))
    hash_filter = np.zeros(1 << 20, bool)
    hash_filter[model.terms & len(hash_filter) - 1] = True
    for terms in _hash_terms(words):
        candidates = np.flatnonzero(hash_filter[terms & len(hash_filter) - 1])
        lexicon_indices = np.minimum(
            np.searchsorted(model.terms, terms[candidates]), len(model.terms) - 1
        )
        in_lexicon = model.terms[lexicon_indices] == terms[candidates]
        scores[candidates[in_lexicon]] = model.log_odds[lexicon_indices[in_lexicon]]
    return scores


def _log_p_value(segment: Column, model: ToxicityModel) -> Column:
    """Return the Gumbel tail log-probability that a clean text of this length has a segment scoring at least as high."""
    log_expected = (
        log(model.rate * col("scan.n_words")) - model.decay * segment.log_odds
    )
    return coalesce(log(-expm1(-exp(log_expected))), log_expected)


def _combine_p_values(model: ToxicityModel) -> Column:
    """Combine segment p-values as in Fisher's method, on a log scale so that no single text dominates a fit."""
    return log1p(
        aggregate(
            "scan.segments",
            lit(0.0),
            lambda acc, segment: acc - _log_p_value(segment, model),
        )
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the id and label of each example that shares no MinHash band with a lower-id example of the same label."""
    salts = mix64(np.arange(1, 2 * _BANDS + 1, dtype=np.uint64)) | 1

    def compute_minhash_bands(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        shingle_starts, shingles = words.shingles(words.hashes(), 5)
        text_indices, group_starts = np.unique(
            words.owners[shingle_starts], return_index=True
        )
        minhashes = np.array(
            [np.minimum.reduceat(shingles * salt, group_starts) for salt in salts]
        )
        bands_by_text = dict(
            zip(
                text_indices.tolist(),
                (mix64(minhashes[::2]) ^ minhashes[1::2]).view(np.int64).T.tolist(),
            )
        )
        return pa.array(
            [bands_by_text.get(text_index, []) for text_index in range(len(texts))],
            pa.list_(pa.int64()),
        )

    signatures = materialize(
        examples.select(
            "id",
            "toxic",
            map_texts(compute_minhash_bands, "text", "array<long>").alias("bands"),
        )
    )
    min_id_per_band = (
        signatures.withColumn("band", explode("bands"))
        .groupBy("toxic", "band")
        .agg(F.min("id").alias("id"))
    )
    representatives = (
        min_id_per_band.groupBy("id", "toxic")
        .count()
        .filter(col("count") >= _BANDS)
        .drop("count")
    )
    return representatives.union(
        signatures.filter("size(bands) = 0").select("id", "toxic")
    ).distinct()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per (stem, word, label) from batches of (text, toxic) rows."""
    for batch in batches:
        for toxic in (False, True):
            for texts in iter_chunks(
                batch["text"].filter(
                    batch["toxic"].to_numpy(zero_copy_only=False) == toxic
                )
            ):
                words = TokenizedTexts(normalize_unicode(texts))
                occurrences = pa.table(
                    [*_hash_terms(words), words.owners], ["stem", "word", "text"]
                )
                by_word = occurrences.group_by(["stem", "word"], use_threads=False)
                counts = by_word.aggregate(
                    [("text", "count"), ("text", "count_distinct")]
                )
                counts = counts.append_column("toxic", pa.repeat(toxic, len(counts)))
                yield from counts.rename_columns(
                    ["stem", "word", "uses", "texts", "toxic"]
                ).to_batches()


def _fit_lexicon(examples: DataFrame, rule: LexiconRule) -> ToxicityModel:
    sums = {
        f"{label}_{count_col}": F.sum(
            when(col("toxic") == (label == "toxic"), col(count_col)).otherwise(0)
        )
        for label in ("toxic", "clean")
        for count_col in ("uses", "texts")
    }
    word_counts = examples.mapInArrow(
        _count_words, "stem long, word long, uses long, texts long, toxic boolean"
    )
    terms = word_counts.withColumn("term", explode(array("stem", "word")))
    with materialized(
        terms.groupBy("term").agg(*(total.alias(name) for name, total in sums.items()))
    ) as term_counts:
        totals = (
            term_counts.filter("term % 2 = 0")
            .agg(*(F.sum(name).alias(name) for name in sums))
            .first()
        )
        if not (totals.toxic_uses and totals.clean_uses):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), drift=-1.0)

        # The prior adds the same pseudo-counts to both classes, proportional to each word's overall frequency.
        prior_words = rule.prior_share * (totals.toxic_uses + totals.clean_uses)
        prior = rule.prior_share * (col("toxic_uses") + col("clean_uses"))
        toxic_rate, clean_rate = (
            (col(n) + prior) / (totals[n] + prior_words)
            for n in ("toxic_uses", "clean_uses")
        )
        # Test significance on document frequency, because words tend to repeat within a text.
        pooled_rate = (col("toxic_texts") + col("clean_texts")) / (
            totals.toxic_texts + totals.clean_texts
        )
        log_likelihood_ratio = sum(
            coalesce(
                col(name) * log(col(name) / (pooled_rate * totals[name])), lit(0.0)
            )
            for name in ("toxic_texts", "clean_texts")
        )
        scored_terms = term_counts.withColumns(
            {"log_odds": log(toxic_rate / clean_rate), "evidence": log_likelihood_ratio}
        )
        toxic_terms = scored_terms.filter(
            (col("log_odds") >= rule.min_log_odds)
            & (col("evidence") >= rule.min_evidence)
        )
        lexicon = (
            toxic_terms.orderBy(desc("evidence"), "term")
            .limit(rule.max_terms)
            .toArrow()
            .sort_by("term")
        )

    # Pool all occurrences not covered by the toxic words or stems into a single out-of-vocabulary term.
    hashes = lexicon["term"].to_numpy()
    toxic_oov_rate, clean_oov_rate = (
        1
        - np.bincount(hashes & 1, lexicon[name].to_numpy(), 2).max()
        / (totals[name] + prior_words)
        for name in ("toxic_uses", "clean_uses")
    )
    return ToxicityModel(
        hashes,
        lexicon["log_odds"].to_numpy(),
        drift=math.log(toxic_oov_rate / clean_oov_rate),
    )


def _fit_gumbel_tail(clean_scans: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Estimate K and λ from clean texts. With few segments, λ stays near 1, its theoretical value for log-odds."""
    segments = col("scan.segments")
    total_score = aggregate(
        segments, lit(0.0), lambda acc, segment: acc + segment.log_odds
    )
    totals = clean_scans.agg(
        F.sum("scan.n_words"), F.sum(size(segments)), F.sum(total_score)
    ).first()
    word_count, segment_count, score_sum = (
        (total or 0) + _PRIOR_SEGMENTS for total in totals
    )
    return replace(
        model, rate=segment_count / word_count, decay=segment_count / score_sum
    )


def _fit_platt_scaling(scans: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit Platt scaling on a histogram of the combined p-values, using Newton's method with a small ridge penalty."""
    histogram = (
        scans.groupBy(F.round(_combine_p_values(model), 2), "toxic").count().collect()
    )
    # One clean pseudo-observation with zero evidence keeps scores below 0.5 when there are no training examples.
    evidence, labels, weights = np.array(sorted([(0.0, False, 1), *histogram]), float).T
    features = np.stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        log_odds = candidate @ features
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _RIDGE / 2 * candidate @ candidate
        )

    step = np.ones(2)
    while np.abs(step).max() > 1e-6:
        predicted = np.exp(-np.logaddexp(0, -coefficients @ features))
        hessian = features * (
            weights * predicted * (1 - predicted)
        ) @ features.T + _RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (weights * (labels - predicted)) - _RIDGE * coefficients
        )
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        coefficients += step
    return replace(
        model, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )
