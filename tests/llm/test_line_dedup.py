import random

import pytest

from rostermart.llm.jobs import deduplicated_lines
from rostermart.llm.line_dedup import remove_repeated_lines
from tests.llm.support import column_values_by_id, documents, split_words
from tests.support import make_df, rows_of


def reference_line_dedup(texts: list[str], window_size: int = 3) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        for start in range(len(nonblank_indices) - window_size + 1):
            window = tuple(
                lines[index] for index in nonblank_indices[start : start + window_size]
            )
            if window in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + window_size - 1] + 1,
                    )
                )
            seen.add(window)
        results.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny\na\nb\nc\n",
        "a\nb\nz\nc\nd",
        "a\nb\nc\nd",
        "q\nq\nq\nq\nq",
    ]
    result = (
        remove_repeated_lines(documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["text"] == ["a\nb\nc\nd", "x\ny\n", "a\nb\nz\nc\nd", "", "q"]
    assert result["n_lines_removed"] == [0, 8, 0, 4, 4]
    assert result["removed_lines"][1] == [
        {"first": 1, "last": 5},
        {"first": 7, "last": 9},
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_skewed_windows_and_long_texts_match_reference(spark, without_broadcast, size):
    rng = random.Random(size)
    lines = [*"abcdefghij", "", " "]
    footer = "\nterms\nprivacy\ncontact"
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(9))) + footer * (n % 3 == 0)
        for n in range(900)
    ]
    texts.append("\n".join(str(rng.randrange(40)) for _ in range(50_000)))
    assert column_values_by_id(
        remove_repeated_lines(documents(spark, texts), size), "text"
    ) == reference_line_dedup(texts, size)


def test_job_matches_reference(spark, corpus_dir, corpus):
    texts = [doc["text"] for doc in sorted(corpus, key=lambda doc: doc["doc_id"])]
    assert (
        column_values_by_id(deduplicated_lines(spark, corpus_dir), "text")
        == reference_line_dedup(texts)
        != texts
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (None, None),
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (3, "x\ny\nz"),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, doc int, ranges int",
        [(*row, 8, 9) for row in rows],
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines_removed", "removed_lines"]
    assert rows_of(result_df, *docs_df.columns) == [
        (*row, 8, 9) for row in [(None, None), (None, ""), *rows[2:]]
    ]
    assert remove_repeated_lines(docs_df.limit(0)).isEmpty()
