import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest

from rostermart.llm.jobs import language_predictions
from rostermart.llm.language import (
    TrainingConfig,
    normalized_code_points,
    fit_language_model,
    ngram_set,
    identify_language,
    presence_kernel,
)
from tests.llm.support import column_values_by_id, documents
from tests.support import make_df, rows_of

LABELLED_TEXT_SCHEMA = "text string, lang string"
SENTENCES = [
    ("the weather is fine and the children are playing", "en"),
    ("where would they go when the night falls", "en"),
    ("das Wetter ist schön und die Kinder spielen", "de"),
    ("wohin würden sie gehen wenn die Nacht kommt", "de"),
]


def grams(text: str, max_n: int) -> np.ndarray:
    return ngram_set(normalized_code_points(text), max_n)


def test_presence_kernel_counts_shared_ngrams_once():
    left, right = grams("Ab, ab!", 2), grams("b", 2)
    assert (len(left), len(right)) == (6, 4)
    assert presence_kernel([left], [left, right]).tolist() == [
        [1, pytest.approx(3 / 24**0.5)]
    ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    model = fit_language_model(
        make_df(spark, LABELLED_TEXT_SCHEMA, SENTENCES), TrainingConfig(ridge=0.5)
    )
    train, test = (
        [grams(text, 4) for text in texts]
        for texts in (dict(SENTENCES), ["the child", "die Kinder"])
    )
    targets = np.array(
        [[lang == name for name in model.languages] for _, lang in SENTENCES], float
    )
    expected = presence_kernel(test, train) @ np.linalg.solve(
        presence_kernel(train, train) + 0.5 * np.eye(4), targets
    )
    assert model.outputs(test) == pytest.approx(expected, abs=1e-5)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    rows = rows_of(language_predictions(spark, corpus_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_small_sample_includes_rare_language_regardless_of_partitioning(spark):
    rng = random.Random(6)
    rows = [("".join(rng.choices("abcde ", k=40)), "common") for _ in range(2000)] + [
        ("xyz zyx", "rare")
    ] * 500
    docs_df = make_df(spark, LABELLED_TEXT_SCHEMA, rows)
    config = TrainingConfig(texts_per_language=20, landmarks=8)
    model = fit_language_model(docs_df, config)
    repartitioned_model = fit_language_model(docs_df.repartition(3), config)
    assert np.allclose(model.weights, repartitioned_model.weights, atol=1e-6)
    assert model.outputs([grams("zyx", 4), grams("abe", 4)]).argmax(
        axis=1
    ).tolist() == [1, 0]


def test_random_letters_score_low_but_ideographic_text_does_not(spark, corpus):
    rng = random.Random(7)

    # Synthetic texts. The ideographic ones share very few n-grams, mimicking a small sample of such a language.
    def make_random_text(characters: str) -> str:
        return "".join(rng.choices(characters, k=300))

    ideographs = "".join(map(chr, range(0x4E00, 0x4F00)))
    examples = [(doc["text"], doc["lang"]) for doc in corpus[200:]] + [
        (make_random_text(ideographs), "zh") for _ in range(30)
    ]
    prose = [doc["text"] for doc in corpus[:200] if len(doc["text"]) > 100] + [
        make_random_text(ideographs)
    ]
    noise = [make_random_text(ascii_lowercase + " " * 5) for _ in range(20)]
    model = fit_language_model(make_df(spark, LABELLED_TEXT_SCHEMA, examples))
    scores = column_values_by_id(
        identify_language(documents(spark, prose + noise), model), "score"
    )
    assert min(scores[: len(prose)]) > 0.3 and max(scores[len(prose) :]) < 0.15


def test_handles_edge_case_rows(spark):
    model = fit_language_model(
        make_df(
            spark,
            LABELLED_TEXT_SCHEMA,
            [*SENTENCES, (None, "fr"), ("12", "fr"), ("sans nom", None)],
        )
    )
    texts = [
        None,
        "",
        "12 + 3 😀",
        "0 " * 500_000 + "die Kinder spielen",
        "the night",
        "the night",
        "日本語の文章です",
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, score string",
        [(doc_id, text, "old") for doc_id, text in enumerate(texts)],
    )
    rows = rows_of(identify_language(docs_df, model), "doc_id", "lang_pred", "score")
    assert model.languages == ["de", "en"]
    assert [row[1] for row in rows[:6]] == ["und", "und", "und", "de", "en", "en"]
    assert [row[2] for row in rows[:3]] == [0, 0, 0] and rows[6][2] < 0.3 < rows[3][2]


def test_empty_training_set_predicts_undetermined(spark):
    docs_df = make_df(spark, LABELLED_TEXT_SCHEMA, SENTENCES)
    model = fit_language_model(docs_df.limit(0))
    assert set(rows_of(identify_language(docs_df, model), "lang_pred", "score")) == {
        ("und", 0)
    }
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(docs_df, TrainingConfig(max_languages=1))
