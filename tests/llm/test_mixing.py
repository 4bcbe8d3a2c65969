import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from rostermart.llm.jobs import DOMAIN_WEIGHTS, training_mix
from rostermart.llm.mixing import MixLevel, MixConfig, mix_sources, plan_budgets
from tests.support import executed_plan, make_df, rows_of

DOCUMENT_COUNTS_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n long"
)
MIXTURE_LEVELS = [
    MixLevel("domain", {"web": 3}),
    MixLevel("lang", {"en": 2, ("books", "en"): 1, "xx": 0}),
    MixLevel("source"),
]
SUPPLY_BY_SOURCE = {
    ("books", "de", "e"): 1000,
    ("books", "en", "d"): 1000,
    ("web", "de", "c"): 150,
    ("web", "en", "a"): 10,
    ("web", "en", "b"): 300,
    ("web", "xx", "f"): 1000,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(
            400,
            [50, 50, 100, 10, 190, 0],
            id="a sibling source makes up for a short one",
        ),
        pytest.param(
            600, [75, 75, 150, 10, 290, 0], id="a language is used up exactly"
        ),
        pytest.param(
            608,
            [76, 76, 150, 10, 296, 0],
            id="a sibling language makes up before another domain",
        ),
        pytest.param(
            1001,
            [271, 270, 150, 10, 300, 0],
            id="only an exhausted domain passes its shortage on",
        ),
        pytest.param(
            9000, [1000, 1000, 150, 10, 300, 0], id="no budget exceeds the supply"
        ),
    ],
)
def test_budget_shortfall_is_reallocated_to_siblings_first(spark, total, budgets):
    docs_df = make_df(
        spark,
        DOCUMENT_COUNTS_SCHEMA,
        [(0, *path, tokens) for path, tokens in SUPPLY_BY_SOURCE.items()],
    )
    planned_budgets = rows_of(
        plan_budgets(docs_df, MixConfig(MIXTURE_LEVELS, total), col("n")),
        "path",
        "budget",
    )
    assert planned_budgets == [
        (list(path), budget) for path, budget in zip(SUPPLY_BY_SOURCE, budgets)
    ]


def test_samples_longest_prefix_within_each_leaf_budget_across_epochs(
    spark, without_broadcast
):
    rng = random.Random(4)
    paths = rng.choices(list(SUPPLY_BY_SOURCE), [2, 3, 1, 1, 9, 1], k=1500)
    docs_df = make_df(
        spark,
        DOCUMENT_COUNTS_SCHEMA,
        [(doc_id, *path, rng.randrange(1, 90)) for doc_id, path in enumerate(paths)],
    )
    config = MixConfig(MIXTURE_LEVELS, corpus_share=1.2, max_epochs=3, seed=7)

    def collect_sample(df, config):
        mixed_df = mix_sources(df, config, col("n"), identity=["doc_id"])
        return rows_of(mixed_df, "source", "epoch", "draw", "doc_id", "n_tokens")

    all_rows, expected = collect_sample(docs_df, replace(config, corpus_share=9)), []
    for path, budget in rows_of(
        plan_budgets(docs_df, config, col("n")), "path", "budget"
    ):
        source_rows = [row for row in all_rows if row[0] == path[-1]]
        expected += [
            row
            for row, cumulative_tokens in zip(
                source_rows, accumulate(row[-1] for row in source_rows)
            )
            if cumulative_tokens <= budget
        ]
    assert collect_sample(docs_df.repartition(5), config) == sorted(expected)
    assert {row[1] for row in expected} == {0, 1, 2}
    first_epoch_ids, second_epoch_ids = (
        [row[3] for row in all_rows if row[:2] == ("b", epoch)] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_training_mix_matches_domain_weights_without_python_udfs(spark, corpus_dir):
    mixed_df = training_mix(spark, corpus_dir)
    tokens_by_domain = Counter()
    for domain, count in rows_of(mixed_df, "domain", "n_tokens"):
        tokens_by_domain[domain] += count
    percentages = {
        name: 100 * count / tokens_by_domain.total()
        for name, count in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(DOMAIN_WEIGHTS, abs=2)
    assert "Python" not in executed_plan(mixed_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, "s"),
        (2, " ", "s"),
        (3, "a", "s"),
        (3, "a", "s"),
        (4, "w " * 200_000, "t"),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, source string, path int, epoch int",
        [(*row, 8, 9) for row in rows],
    )
    docs_df = docs_df.selectExpr("*", "path AS _salt", "path AS _their_path_")
    config = MixConfig([MixLevel("source")])
    mixed_rows = rows_of(
        mix_sources(docs_df, config), "doc_id", "n_tokens", "_salt", "epoch"
    )
    assert mixed_rows == [
        (None, 2, 8, 0),
        (3, 1, 8, 0),
        (3, 1, 8, 0),
        (4, 200_000, 8, 0),
    ]
    assert mix_sources(docs_df.limit(0), config).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig([MixLevel("source", {"a": -1})])
