import random
from collections import Counter
from importlib.resources import files

import pyarrow.parquet as pq

from rostermart.llm.jobs import quality_verdicts
from rostermart.llm.quality import QualityRule, apply_quality_rules
from tests.llm.support import column_values_by_id, documents, random_words, split_words
from tests.support import executed_plan, make_df, rows_of, run_sql

PROSE = "The harbour was quiet that morning, and the boats lay still on the water."


def test_base_signals_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(
        data_dir, files("rostermart.llm").joinpath("quality_signals.sql").read_text()
    )
    assert rows_of(
        quality_verdicts(spark, data_dir), *expected.column_names
    ) == rows_of(expected)


def test_words_in_repeated_ngrams_are_counted_once(spark):
    def count_repeated_ngram_words(words):
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )

    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, rng.randrange(60), vocabulary=2)) for _ in range(80)
    ]
    texts += [
        "a a a a a a",
        "a b c d e x a b c d e",
        " ".join(random_words(rng, 150_000, vocabulary=12)),
    ]
    actual = column_values_by_id(
        apply_quality_rules(documents(spark, texts)), "n_repeat_words"
    )
    assert actual == [count_repeated_ngram_words(split_words(text)) for text in texts]
    assert actual[-3:-1] == [6, 10]


def test_each_violation_is_reported_in_failed_rules(spark):
    words = PROSE.split()
    cases = {
        PROSE: [],
        "Much too short.": ["too_short"],
        f"{PROSE} {PROSE}": ["repeated_passages"],
        " ".join("abcdefghijkl"): ["word_length"],
        " ".join(f"{word}##" for word in words): ["symbols"],
        PROSE.upper(): ["capitals"],
        " ".join(f"{10**9 + n}" for n in range(30)): ["few_letters"],
        " ".join(f"{a}{b}ble" for a in "bcdfghjk" for b in "aeiouyl"): [
            "few_stop_words"
        ],
        " ".join(f"{word} {word}" for word in words): ["stutter"],
        PROSE + "\nMenu\nHome\nMenu\nMenu\nHome\nHome": ["repeated_lines"],
        "\n".join(f"- {' '.join(words[start : start + 5])}" for start in (0, 5, 10)): [
            "bullet_lines"
        ],
        "\n".join(
            f"{' '.join(words[start : start + 4])}… " for start in (0, 4, 8, 12)
        ): ["ellipsis_lines"],
    }
    result_df = apply_quality_rules(documents(spark, cases))
    assert column_values_by_id(result_df, "failed_rules") == list(cases.values())


def test_bounds_are_inclusive_and_exact(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.1, at_most=0.3)
    ]
    texts = ["x " * (10 - n_symbols) + "# " * n_symbols for n_symbols in range(5)]
    assert column_values_by_id(
        apply_quality_rules(documents(spark, texts), rules), "kept"
    ) == [False, True, True, True, False]


def test_quality_rules_handle_edge_case_rows(spark):
    rows = [
        (None, None, "old", 7),
        (1, "", "old", 7),
        (1, "", "old", 7),
        (2, " \t\n\n", None, 7),
        (3, "é 😀 b", "", 7),
    ]
    docs_df = make_df(spark, "doc_id long, text string, kept string, record int", rows)
    assert rows_of(
        apply_quality_rules(docs_df),
        "doc_id",
        "n_words",
        "word_chars",
        "kept",
        "record",
    ) == [
        (None, 0, 0, False, 7),
        (1, 0, 0, False, 7),
        (1, 0, 0, False, 7),
        (2, 0, 0, False, 7),
        (3, 2, 4, False, 7),
    ]
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()


def test_verdicts_agree_with_labels(spark, corpus_dir):
    kept_by_doc_id = dict(
        rows_of(quality_verdicts(spark, corpus_dir), "doc_id", "kept")
    )
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert sum(
        kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.95 * len(labels)


def test_quality_filter_runs_in_one_pass_without_shuffle_or_python_udf(
    spark, corpus_dir
):
    plan = executed_plan(quality_verdicts(spark, corpus_dir).where("kept"))
    assert plan.count("Generate") == 1
    assert "Exchange" not in plan and "Python" not in plan
