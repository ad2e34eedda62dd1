"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by term frequency. Every sample selects one word and a quantised level below its
weight, such that the collision probability of two texts equals their generalised Jaccard similarity: the sum of the
element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from wattloom.llm.documents import map_texts
from wattloom.llm.words import TokenizedTexts, normalize_unicode, mix64

_SAMPLE_BYTES = 4
_TERM_BATCH_SIZE = 256


def weighted_minhash(text: Column | str, n_samples: int = 64, seed: int = 0) -> Column:
    """Compute a binary weighted MinHash signature of the full ``text``, with four bytes per sample.

    The signature depends only on the text's words, ignoring order and case, so signatures are comparable across
    tables and runs. Texts with no words, including null and empty texts, get an all-zero signature.
    """
    salts = generate_salts(n_samples, seed)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(normalize_unicode(texts))
        bags = (
            np.unique(terms, return_counts=True)
            for terms in np.split(words.hashes(), words.bounds[1:-1])
        )
        return pa.array(
            [sample_terms(*bag, salts).astype(">u4").tobytes() for bag in bags],
            pa.binary(),
        )

    return map_texts(compute_signatures, text, "binary")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two signatures."""
    starts = sequence(lit(1), length(left), lit(_SAMPLE_BYTES))
    matches = F.filter(
        starts,
        lambda i: substring(left, i, _SAMPLE_BYTES)
        == substring(right, i, _SAMPLE_BYTES),
    )
    return size(matches) * _SAMPLE_BYTES / length(left)


def generate_salts(n_samples: int, seed: int = 0) -> np.ndarray:
    """Generate one odd multiplier per sample, used to derive each term's pseudorandom variates."""
    return (
        mix64(
            mix64(np.array([seed + 1], np.uint64))
            + np.arange(n_samples, dtype=np.uint64)
        )
        | 1
    )


def sample_terms(
    terms: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Return the hash of one sampled (term, level) per salt. ``terms`` are hashes; ``weights`` must be positive."""
    min_keys = np.full(len(salts), np.inf)
    samples = np.zeros(len(salts), np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    sample_indices = np.arange(len(salts))
    for start in range(0, len(terms), _TERM_BATCH_SIZE):
        batch = slice(start, start + _TERM_BATCH_SIZE)
        lower_offset, upper_offset, scale = _generate_variates(terms[batch], salts)
        step = lower_offset + upper_offset
        levels = np.floor((log_weights[batch] + lower_offset) / step)
        keys = np.log(scale) - (step * levels + upper_offset)
        min_indices = keys.argmin(axis=0)
        batch_samples = terms[batch][min_indices] + levels[
            min_indices, sample_indices
        ].astype(np.int64).view(np.uint64)
        samples = np.where(
            keys[min_indices, sample_indices] < min_keys, batch_samples, samples
        )
        min_keys = np.minimum(min_keys, keys[min_indices, sample_indices])
    return mix64(samples)


def _generate_variates(terms: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Deterministically generate two exponential variates and one Gamma(2, 1) variate per term and sample.

    The first two are the distances from zero to the nearest log-weight grid points below and above it. Their sum is
    the algorithm's other Gamma(2, 1) variate, and the first divided by that sum is its uniform offset.
    """
    bits = terms[:, None] * salts
    bits ^= bits >> 32
    uniform = (
        bits.view(np.uint16)
        .reshape(len(terms), 4, -1)
        .transpose(1, 0, 2)
        .astype(np.float32, order="C")
    )
    uniform += 0.5
    uniform *= 2.0**-16
    uniform[2] *= uniform[3]
    return np.negative(np.log(uniform[:3], out=uniform[:3]), out=uniform[:3])
