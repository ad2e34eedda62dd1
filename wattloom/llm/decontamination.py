"""Detect benchmark contamination in documents with a prefix-filtered join of shingle sets.

Each window of a benchmark item is a set of positional shingles, sorted by ascending corpus frequency. A passage
that meets the containment threshold must contain one of the first few, so only that prefix is joined with the
documents. Candidates that pass the length and position filters are verified word by word, so hash collisions can
add candidates but never false matches.

Documents are scanned twice and never shuffled. A bounded-size Bloom filter drops shingles that cannot be in the
benchmark during the scan. A benchmark that saturates the filter makes the join larger but doesn't affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from wattloom.llm.documents import (
    group_into_lists,
    map_texts,
    iter_chunks,
    row_key,
    struct_array,
    sanitize_text,
)
from wattloom.llm.words import TokenizedTexts
from wattloom.sources.scratch import materialize

_MAX_FILTER_SLOTS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52, 58)
_PROBES_SCHEMA = "struct<n_words: long, probes: array<struct<token: long, position: long, lead: long, context: string>>>"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for detecting overlap between a document and a benchmark.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches any
    document passage of the same length that has at least a ``containment`` fraction of its shingles at the same
    offsets; 1 requires an exact match. A document is contaminated if matches cover at least one word and at least
    ``hit_percent`` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment: float = 1.0
    hit_percent: int = 5

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment must be above 0 and at most 1"
            )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row (id, n_words, n_hit, spans, item_ids, contaminated) per row of ``docs``.

    ``benchmark`` has the columns item_id and text. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased. ``spans`` holds the matched word ranges (start, end), zero-based and end-exclusive.

    Null and empty texts have no words: such documents are never contaminated, and such items match nothing. Long
    texts are not truncated. Duplicate rows and rows with null ids each produce an output row. Items that share an id
    count as one item; an item with a null id still matches but is omitted from ``item_ids``. Other columns are
    ignored. Empty ``docs`` returns no rows, and an empty ``benchmark`` flags no documents.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, rule))
    windows = materialize(item_windows.select("window", "words", "tokens").distinct())
    sizes = [size for (size,) in windows.select(_shingle_size()).distinct().collect()]

    bloom_filter = _ShingleFilter.of(
        windows.select(explode("tokens").alias("token")), sizes
    )
    counts = docs.select(sanitize_text(text_col)).mapInArrow(
        partial(_count_shingles, bloom_filter), "token long, seen long"
    )
    frequencies = counts.groupBy("token").agg(F.sum("seen").alias("seen"))
    prefixes = materialize(
        _select_prefix_shingles(windows, frequencies, rule.containment)
    )

    probe_fn = partial(
        _extract_probes, _ShingleFilter.of(prefixes.select("token"), sizes), rule
    )
    scans = docs.select(
        row_key(id_col, text_col).alias("key"),
        map_texts(probe_fn, text_col, _PROBES_SCHEMA).alias("scan"),
    )
    scans = materialize(scans.select("key", "scan.*"))
    occurrences = materialize(
        _find_occurrences(scans.select("key", "n_words", inline("probes")), prefixes)
    )

    items = (
        occurrences.select("key", "window")
        .distinct()
        .join(item_windows.select("window", "item_id"), "window")
    )
    items = items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlap = scans.select("key", "n_words").join(
        _merge_hit_spans(occurrences).join(items, "key"), "key", "left"
    )
    overlap = overlap.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return overlap.select(
        col("key.id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        "item_ids",
    ).withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= rule.hit_percent * col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`compute_benchmark_overlap` flags as contaminated, keeping all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    texts = keyed.select("key", col("row")[text_col].alias("text"))
    overlap = compute_benchmark_overlap(texts, benchmark, rule, id_col="key")
    return keyed.join(
        materialize(overlap.filter("contaminated").select("key")), "key", "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _ShingleFilter:
    """A blocked Bloom filter of at most 32 MiB over shingle hashes. ``sizes`` lists the shingle lengths in words."""

    slots: np.ndarray
    sizes: list[int]

    @staticmethod
    def of(tokens: DataFrame, sizes: list[int]) -> "_ShingleFilter":
        slots = np.zeros(
            min(1 << (4 * tokens.count()).bit_length(), _MAX_FILTER_SLOTS), np.int64
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
                for shift in _FILTER_SHIFTS
            )
        )
        slot_masks = (
            tokens.groupBy(col("token").bitwiseAND(len(slots) - 1))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return _ShingleFilter(slots, sizes)

    def passing(self, words: TokenizedTexts) -> np.ndarray:
        """Return a 3 x N array (first word index, size, hash) of the shingles that pass the filter, in text order."""
        hashes = words.hashes()
        candidates = [np.empty((3, 0), np.int64)]
        for size in self.sizes:
            starts, tokens = words.shingles(hashes, size)
            tokens = tokens.view(np.int64)
            for shift in _FILTER_SHIFTS:
                hit_indices = np.flatnonzero(
                    self.slots[tokens & (len(self.slots) - 1)] >> (tokens >> shift & 63)
                    & 1
                )
                starts = starts[hit_indices]
                tokens = tokens[hit_indices]
            candidates.append(np.stack([starts, np.full_like(starts, size), tokens]))
        shingles = np.concatenate(candidates, axis=1)
        return shingles[:, np.argsort(shingles[0])]


def _shingle_size() -> Column:
    return F.size("words") - F.size("tokens") + 1


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the distinct sliding windows of each item as (item_id, window, words, tokens).

    ``window`` is a digest of the words, and ``tokens`` holds their shingle hashes.
    """

    def shingle_texts(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        hashes = words.hashes()
        tokens = [[] for _ in texts]
        sizes = np.minimum(words.counts, rule.shingle_words)
        for size in np.unique(sizes[sizes > 0]):
            starts, shingles = words.shingles(hashes, size)
            shingles_by_item = np.split(
                shingles.view(np.int64), np.searchsorted(starts, words.bounds[1:-1])
            )
            for item_index in np.flatnonzero(sizes == size):
                tokens[item_index] = shingles_by_item[item_index]
        phrases = pa.array(
            map(words.phrase, words.bounds, words.bounds[1:]), pa.string()
        )
        return struct_array(
            phrase=phrases, tokens=pa.array(tokens, pa.list_(pa.int64()))
        )

    item = map_texts(
        shingle_texts, "text", "struct<phrase: string, tokens: array<long>>"
    )
    items = benchmark.select("item_id", item.alias("item")).filter("item.phrase != ''")
    items = items.select(
        "item_id", split("item.phrase", " ").alias("words"), "item.tokens"
    )
    length = least(F.size("words"), lit(rule.window_words))
    windows = items.withColumn(
        "first", explode(sequence(lit(1), F.size("words") - length + 1))
    ).select(
        "item_id",
        F.slice("words", "first", length).alias("words"),
        F.slice("tokens", "first", length - _shingle_size() + 1).alias("tokens"),
    )
    return windows.distinct().withColumn(
        "window", unhex(sha2(array_join("words", " "), 256))
    )


def _count_shingles(
    wanted: _ShingleFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch[0]):
            _, _, tokens = wanted.passing(TokenizedTexts(texts))
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), names=["token", "seen"]
            )


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each window's least frequent shingles, at least one of which must appear in any match.

    Shingles that occur in no document are dropped.
    """
    shingles = windows.select(
        "window", posexplode("tokens").alias("offset", "token")
    ).join(frequencies, "token", "left")
    by_frequency = sort_array(
        collect_list(struct(coalesce("seen", lit(0)).alias("seen"), "token", "offset"))
    )
    ordered = windows.join(
        shingles.groupBy("window").agg(by_frequency.alias("ordered")), "window"
    )
    min_overlap = greatest(
        ceil(F.round(F.size("tokens") * containment, 9)).cast("int"), lit(1)
    )
    prefix = F.slice("ordered", 1, F.size("tokens") - min_overlap + 1)
    return ordered.select(
        "window",
        "words",
        _shingle_size().alias("size"),
        min_overlap.alias("needed"),
        inline(prefix),
    ).filter("seen > 0")


def _extract_probes(
    wanted: _ShingleFilter, rule: OverlapRule, texts: pa.Array
) -> pa.Array:
    """Return each text's word count and candidate shingles, with enough context to verify any enclosing window."""
    words = TokenizedTexts(texts)
    starts, sizes, tokens = wanted.passing(words)
    text_indices = words.owners[starts]
    context_radius = np.where(sizes < rule.shingle_words, 0, rule.window_words - sizes)
    context_starts = np.maximum(starts - context_radius, words.bounds[text_indices])
    context_ends = np.minimum(
        starts + sizes + context_radius, words.bounds[text_indices + 1]
    )
    probes = struct_array(
        token=tokens,
        position=starts - words.bounds[text_indices],
        lead=starts - context_starts,
        context=pa.array(map(words.phrase, context_starts, context_ends), pa.string()),
    )
    return struct_array(
        n_words=words.counts, probes=group_into_lists(probes, text_indices, len(texts))
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    length = F.size("words")
    start = col("position") - col("offset")
    long_enough = length <= col("n_words")
    in_bounds = (
        (start >= 0)
        & (start + length <= col("n_words"))
        & (col("offset") <= col("lead"))
    )
    passage = F.slice(
        split("context", " "), (col("lead") - col("offset") + 1).cast("int"), length
    )
    candidates = probes.join(prefixes, "token").withColumn(
        "passage", when(long_enough & in_bounds, passage)
    )
    matched_positions = F.filter(
        sequence(lit(1), length - col("size") + 1),
        lambda pos: F.slice("passage", pos, "size") == F.slice("words", pos, "size"),
    )
    verified = candidates.filter(
        (col("passage") == col("words")) | (F.size(matched_positions) >= col("needed"))
    )
    return verified.select(
        "key", "window", start.alias("start"), (start + length).alias("end")
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into disjoint spans.

    With starts and ends sorted independently, there is a gap wherever the i-th end is less than the next start.
    """
    intervals = collect_set(struct("start", "end"))
    starts = sort_array(intervals.start)
    ends = sort_array(intervals.end)
    bounds = occurrences.groupBy("key").agg(starts.alias("starts"), ends.alias("ends"))
    span_starts = F.filter(
        "starts", lambda start, i: coalesce(get("ends", i - 1) < start, lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return bounds.select(
        "key",
        arrays_zip(span_starts.alias("start"), span_ends.alias("end")).alias("spans"),
    )
