"""Detect licences using the Dice coefficient between the word bigrams of passages and licence templates.

For threshold t, a passage can only match a template of n bigrams if it has between n*t/(2-t) and n*(2-t)/t bigrams
and shares at least n*t/(2-t) with it. These bounds prune nearly all templates at the document level, before splitting
into passages, and most of the rest per passage. The scan uses only built-in expressions, with no join or shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattloom.functions.vectors import typed_literal, let
from wattloom.llm.license_templates import COMMON_LICENSES

# Templates are embedded in the query plan and sent to every task, so their total size is capped.
MAX_TEMPLATE_CHARS = 1 << 23
# Paragraph, sentence and line delimiters. A line containing only comment markers counts as blank.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_PASSAGE_BREAKS = (_PARAGRAPH_BREAK, r"(?<=[.!?])\s", r"(?<=[.!?])\s|\n", r"\n")
_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_LICENSES,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match ``docs`` against (licence, text) ``templates``, returning (id, license, dice, matches) for each row.

    A document's passages are its sentences, lines, paragraphs and full text. Each multi-paragraph template adds one
    more: the concatenation of the paragraphs that mostly overlap it. A passage matches the template with the highest
    Dice coefficient, if that is at least ``threshold``. ``matches`` holds the best (license, dice, passage) per
    licence in descending score order, excluding matches whose paragraphs are all covered by higher-ranked ones.
    ``license`` and ``dice`` come from the top match, or are null and 0. Ties are broken alphabetically by licence.

    Null and empty texts never match, nor do single-word texts or templates. Long texts are not truncated. Duplicate
    rows and rows with null ids each produce an output row. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_overlap_ratio = threshold / (2 - threshold) - _TOLERANCE
    template_records = _prepare_templates(docs.sparkSession, templates)
    templates_lit = typed_literal(
        template_records,
        "array<struct<license: string, bigrams: array<long>, divided: boolean>>",
    )
    vocabulary = sorted(
        {bigram for template in template_records for bigram in template["bigrams"]}
    )

    def select_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = min_overlap_ratio * size(template.bigrams)
            return (size(known_bigrams) >= min_overlap) & (
                size(array_intersect(known_bigrams, template.bigrams)) >= min_overlap
            )

        return F.filter(templates_lit, has_min_overlap)

    def find_best_match(passage: Column, candidates: Column) -> Column:
        def match_bigrams(bigrams: Column) -> Column:
            def passes_length_filter(template: Column) -> Column:
                sizes = size(bigrams), size(template.bigrams)
                return least(*sizes) >= min_overlap_ratio * greatest(*sizes)

            def score_template(template: Column) -> Column:
                dice = _dice_coefficient(bigrams, template.bigrams)
                return struct(
                    (-dice).alias("rank"),
                    template.license.alias("license"),
                    passage.alias("passage"),
                )

            return array_min(
                transform(F.filter(candidates, passes_length_filter), score_template)
            )

        return let(array_distinct(_hash_bigrams(passage)), match_bigrams)

    def find_matches(candidates: Column) -> Column:
        excerpts = _extract_excerpts(
            col(text_col), F.filter(candidates, lambda template: template.divided)
        )
        segments = concat(
            array(text_col),
            excerpts,
            *(split(text_col, pattern) for pattern in _PASSAGE_BREAKS),
        )
        passages = when(size(candidates) > 0, array_distinct(segments)).otherwise(
            array()
        )
        matches = transform(
            passages, lambda passage: find_best_match(passage, candidates)
        )
        return sort_array(
            F.filter(matches, lambda match: -match.rank >= threshold - _TOLERANCE)
        )

    known_bigrams = array_distinct(
        F.filter(_hash_bigrams(col(text_col)), lambda bigram: bigram.isin(vocabulary))
    )
    matches = reduce(
        let,
        (
            select_candidates,
            find_matches,
            _best_match_per_license,
            _drop_fragment_matches,
        ),
        known_bigrams,
    )
    top_match = get("matches", 0)
    return docs.select(id_col, matches.alias("matches")).select(
        id_col,
        top_match.license.alias("license"),
        coalesce(top_match.dice, lit(0.0)).alias("dice"),
        "matches",
    )


def read_templates(template_dir: Path) -> list[tuple[str, str]]:
    """Read full licence texts as templates from a local directory of files named like ``Apache-2.0.txt``."""
    return [
        (path.name.removesuffix(".txt"), path.read_text("utf-8"))
        for path in sorted(template_dir.iterdir())
    ]


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute the templates' bigram hashes with the same Spark expression used for documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates exceed {MAX_TEMPLATE_CHARS} characters; scan with one part of them at a time"
        )
    templates_lit = typed_literal(list(templates), "array<array<string>>")
    name, text = col("pair")[0], col("pair")[1]
    fields = {
        "license": name,
        "bigrams": array_distinct(_hash_bigrams(text)),
        "divided": text.rlike(_PARAGRAPH_BREAK),
    }
    df = (
        spark.range(1, numPartitions=1)
        .select(explode(templates_lit).alias("pair"))
        .withColumns(fields)
        .select(*fields)
    )
    return [row.asDict() for row in df.collect() if row.bigrams]


def _extract_excerpts(text: Column, templates: Column) -> Column:
    """For each template, concatenate the paragraphs of ``text`` that share over half of their bigrams with it."""

    def with_bigrams(paragraph: Column) -> Column:
        return struct(
            paragraph.alias("text"),
            array_distinct(_hash_bigrams(paragraph)).alias("bigrams"),
        )

    def build_excerpt(paragraphs: Column, template: Column) -> Column:
        def overlaps_template(paragraph: Column) -> Column:
            return 2 * size(
                array_intersect(template.bigrams, paragraph.bigrams)
            ) > size(paragraph.bigrams)

        return array_join(F.filter(paragraphs, overlaps_template).text, "\n\n")

    hashed_paragraphs = transform(split(text, _PARAGRAPH_BREAK), with_bigrams)
    excerpts = let(
        hashed_paragraphs,
        lambda paragraphs: transform(templates, lambda t: build_excerpt(paragraphs, t)),
    )
    return when(size(templates) > 0, excerpts).otherwise(array())


def _hash_bigrams(text: Column) -> Column:
    """Hash the word bigrams of ``text``, ignoring case and punctuation and normalising "licence" to "license"."""
    normalized = replace(lower(coalesce(text, lit(""))), lit("licence"), lit("license"))

    def hash_word_pairs(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, index: xxhash64(words[index], word))

    return let(array_remove(split(normalized, r"[^\p{L}\p{N}]+"), ""), hash_word_pairs)


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * size(array_intersect(left, right)) / (size(left) + size(right))


def _best_match_per_license(matches: Column) -> Column:
    def get_best_match(license_id: Column) -> Column:
        match = F.filter(matches, lambda match: match.license == license_id)[0]
        return struct(
            license_id.alias("license"),
            (-match.rank).alias("dice"),
            match.passage.alias("passage"),
        )

    return transform(array_distinct(matches.license), get_best_match)


def _drop_fragment_matches(matches: Column) -> Column:
    """Drop matches whose paragraphs are all covered by higher-ranked matches.

    Versions of a licence share most of their paragraphs, so a fragment of one would otherwise match another.
    """

    def split_paragraphs(match: Column) -> Column:
        return split(match.passage, _PARAGRAPH_BREAK)

    def has_uncovered_paragraph(match: Column, index: Column) -> Column:
        covered = flatten(transform(F.slice(matches, 1, index), split_paragraphs))
        return size(array_except(split_paragraphs(match), covered)) > 0

    return F.filter(matches, has_uncovered_paragraph)
