from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from rostermart.sources.scratch import materialize
from tests.llm.support import DOCUMENT_SCHEMA, split_words
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def planted(spark, corpus):
    """Return each stage's output for a corpus with injected edge cases and columns named like operator internals."""
    source_doc = next(
        doc for doc in corpus if doc["lang"] == "de" and doc["text"].count("\n") > 8
    )
    lines = source_doc["text"].split("\n")
    # Synthetic cases: unidentifiable text, an exact duplicate, a copied passage, a near-duplicate and random letters.
    cases = {
        9001: None,
        9002: "12 34 56",
        9003: "これは日本語で書かれた文章であり、どの言語にも似ていません。",
        9004: source_doc["text"],
        9005: "\n".join([*lines[2:6], "Der die und das ist nicht ein neuer Satz."]),
        9006: " ".join([*split_words(source_doc["text"]), "ende"]),
        9007: "xqzj vkwp hgfd zxcv bnmq wrtp lkjh qpzm xncb vlak sjdh fgqw zmxk plqk",
    }
    rows = [tuple(doc.values()) for doc in corpus] + [
        (doc_id, text, None, None, None) for doc_id, text in cases.items()
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0]]).withColumns(
        dict.fromkeys(["score", "epoch", "row"], lit("own"))
    )
    stage_outputs = {"input": docs_df}
    for name, stage in STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, ""))
    return stage_outputs


def texts_after_stage(stage_outputs, stage: str) -> dict:
    return dict(rows_of(stage_outputs[stage], "doc_id", "text"))


def test_all_stages_except_last_preserve_input_columns(planted):
    for name, _ in STAGES[:-1]:
        assert planted[name].dtypes == planted["input"].dtypes
        assert set(rows_of(planted[name], "score", "epoch", "row")) == {("own",) * 3}


def test_language_id_drops_only_unidentifiable_documents(planted):
    dropped_ids = (
        texts_after_stage(planted, "input").keys()
        - texts_after_stage(planted, "language_id").keys()
    )
    assert dropped_ids == {9001, 9002, 9003, 9007}
    assert rows_of(planted["language_id"].where("doc_id = 9004"), "lang") == [("de",)]


def test_line_dedup_removes_duplicate_passages_and_drops_emptied_documents(planted):
    texts = texts_after_stage(planted, "line_dedup")
    assert (
        9004 not in texts and texts[9005] == "Der die und das ist nicht ein neuer Satz."
    )
    assert planted["line_dedup"].where("n_chars != length(text)").isEmpty()


def test_keeps_one_document_per_near_duplicate_cluster(planted):
    before = texts_after_stage(planted, "line_dedup")
    after = texts_after_stage(planted, "near_duplicates")
    assert 9006 in before and 9006 not in after
    assert (
        planted["near_duplicates"].count()
        == len(set(after.values()))
        > 0.9 * len(before)
    )


def test_tokenization_round_trips_every_mixed_row(planted, tokenizer):
    mixed_rows = rows_of(planted["mixing"], "doc_id", "text")
    assert set(Counter(mixed_rows).values()) == {1, 2}
    decoded_rows = rows_of(
        tokenizer.decode(planted["tokenization"]), "doc_id", "decoded"
    )
    assert decoded_rows == [(doc_id, text.encode()) for doc_id, text in mixed_rows]
    assert planted["tokenization"].where("NOT round_trips").isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = run(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "lang", "source", "n_tokens", "token_ids", "round_trips"]
        and result_df.isEmpty()
    )
