"""Target data mixture for the predefined query and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from wattloom.llm.mixing import Recipe

# Curated sources by domain. All other sources default to the web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}

# Upsamples curated domains and lower-resource languages, using each document at most three times.
BALANCED_RECIPE = Recipe(
    weights={
        ("web",): 45,
        ("books",): 20,
        ("news",): 20,
        ("forums",): 15,
        ("en",): 40,
        ("de",): 20,
        ("es",): 20,
        ("fr",): 20,
    },
    max_epochs=3,
    seed=2026,
)


def domain_language_source_levels() -> dict[str, Column]:
    """Return the mixing hierarchy levels for a table with ``lang`` and ``source`` columns."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return {
        "domain": coalesce(*domain_cases, lit("web")),
        "lang": col("lang"),
        "source": col("source"),
    }
