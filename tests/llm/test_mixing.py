"""Test token budgets against hand-computed values, and sampling against a sequential scan of each leaf's epochs."""

import random
from collections import Counter

from pyspark.sql.functions import col

from tests.builders import frame, values
from tests.llm.corpora import generate_text, with_conflicting_columns
from wattloom.llm.mixing import Recipe, allocate_leaf_budgets, mix

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def collect_budgets(
    spark, tokens_by_path: dict[str, int], recipe: Recipe
) -> dict[str, int]:
    leaves_df = frame(
        spark,
        [(path.split("/"), n_tokens) for path, n_tokens in tokens_by_path.items()],
        "path array<string>, tokens long",
    )
    depth = next(iter(tokens_by_path)).count("/") + 1
    return {
        "/".join(leaf.path): leaf.budget
        for leaf in allocate_leaf_budgets(leaves_df, depth, recipe).collect()
    }


def run_mix(spark, rows: list[tuple], recipe: Recipe, partitions: int = 1, **options):
    docs = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA)).repartition(
        partitions
    )
    return mix(docs, {"lang": col("lang"), "source": col("source")}, recipe, **options)


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    tokens_by_path = {
        "web/en/a": 10,
        "web/en/b": 900,
        "web/de/a": 900,
        "books/en/c": 900,
        "books/de/c": 20,
        "books/de/d": 30,
    }
    recipe = Recipe(
        {("web",): 3, ("books",): 2, ("en",): 2, ("books", "en"): 1},
        total_tokens=1000,
        max_epochs=1,
    )
    assert collect_budgets(spark, tokens_by_path, recipe) == {
        "web/en/a": 10,
        "web/en/b": 390,
        "web/de/a": 200,
        "books/en/c": 350,
        "books/de/c": 20,
        "books/de/d": 30,
    }


def test_cascading_shortfalls_and_rounding_preserve_total_budget(spark):
    budgets = collect_budgets(
        spark,
        {"a": 5, "b": 11, "c": 500, "d": 500, "e": 500},
        Recipe(total_tokens=102, max_epochs=2),
    )
    assert sorted(budgets.values()) == [10, 22, 23, 23, 24]


def test_budget_above_capacity_exhausts_all_but_zero_weight_leaves(spark):
    recipe = Recipe({("spam",): 0}, total_tokens=10**15, max_epochs=3)
    assert collect_budgets(spark, {"x/a": 5, "x/spam": 100, "y/spam": 100}, recipe) == {
        "x/a": 15
    }


def test_samples_prefix_of_shuffled_epochs_per_leaf(spark):
    rng = random.Random(1)
    token_counts = [rng.randint(1, 30) for _ in range(300)]
    rows = [
        (
            n,
            generate_text(n, n_tokens),
            "en" if n % 7 else "de",
            "hot" if n % 3 else "rare",
        )
        for n, n_tokens in enumerate(token_counts)
    ]
    columns = ("lang", "source", "epoch", "shuffle_key", "doc_id", "n_tokens")
    all_rows = values(
        run_mix(spark, rows, Recipe(total_tokens=10**9, max_epochs=9, seed=5)), *columns
    )
    assert Counter(
        (doc_id, n_tokens) for *_, doc_id, n_tokens in all_rows
    ) == dict.fromkeys(enumerate(token_counts), 9)
    first_epoch_ids, second_epoch_ids = (
        [row[4] for row in all_rows if row[2] == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids

    remaining_budgets = dict.fromkeys({row[:2] for row in all_rows}, 1000)
    expected = []
    for *row, n_tokens in all_rows:
        if sampled_tokens := min(n_tokens, remaining_budgets[tuple(row[:2])]):
            remaining_budgets[tuple(row[:2])] -= sampled_tokens
            expected.append((*row, sampled_tokens))
    mixed_df = run_mix(
        spark,
        rows,
        Recipe(total_tokens=4000, max_epochs=9, seed=5),
        partitions=5,
        slices=8,
    )
    assert values(mixed_df, *columns) == expected and not any(
        remaining_budgets.values()
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, "en", "a"),
        (2, " \n", "en", "a"),
        (3, long_text, "en", "a"),
        *[(None, "a\tb  c", None, None)] * 3,
    ]
    mixed_df = run_mix(spark, rows, Recipe(total_tokens=14))
    assert len(mixed_df.columns) == len(set(mixed_df.columns))
    assert values(
        mixed_df, "doc_id", "text", "lang", "source", "epoch", "n_tokens", "path"
    ) == [
        *[
            (None, "a\tb  c", "unknown", "unknown", 0, n_tokens, "extra")
            for n_tokens in (1, 3, 3)
        ],
        (3, long_text, "en", "a", 0, 7, "extra"),
    ]
