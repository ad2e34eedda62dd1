"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

TABLES = ("documents", "pages", "benchmark", "labels")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung keit ein ge ber ach ü ö tz pf lich".split(),
    "fr": "eau é è ç oi que ment aux elle ier tre ê".split(),
    "ru": "ст но то на ен ов ни ра во ко щи жы".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row node path tokens identity slice cut rest epoch n_tokens domain spans scan score matches dice license "
    "fingerprint component_id copy verdict page payload original content part body end event log toxic bands"
).split()


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    return " ".join(words(random.Random(seed), num_words, lang))


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names conflict with the operators' internal ones."""
    return with_conflicting_columns(frame(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
