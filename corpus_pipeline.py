"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the input columns. `run` checkpoints each intermediate result as Parquet in the shared
checkpoint directory and reads it back, so losing an executor never recomputes earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from rostermart.llm.columns import has_word, apply_with_passthrough
from rostermart.llm.jaccard_join import drop_near_duplicates
from rostermart.llm.jobs import read_table, standard_mix, with_predicted_language
from rostermart.llm.line_dedup import remove_repeated_lines
from rostermart.llm.runtime import keeping_only_the_result, stored
from rostermart.llm.tokenization import Tokenizer

# Random letters and scripts unseen in training score below this threshold. Text without letters scores 0.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents that score below `MIN_LANGUAGE_SCORE`.

    The model is trained on the documents' own labels. Documents with null text or no letters are
    dropped. The result is empty if there is no labelled text to train on.
    """

    def stage(df: DataFrame) -> DataFrame:
        accepted = with_predicted_language(df).where(col("score") >= MIN_LANGUAGE_SCORE)
        return accepted.withColumn("lang", col("lang_pred"))

    return apply_with_passthrough(docs, ["doc_id", "text", "lang"], stage)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, recompute `n_chars`, and drop documents emptied by the deduplication."""

    def stage(df: DataFrame) -> DataFrame:
        return remove_repeated_lines(df).where(
            (col("n_lines_removed") == 0) | has_word(col("text"))
        )

    return apply_with_passthrough(docs, ["doc_id", "text"], stage).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at 80% Jaccard similarity of five-word shingles.

    Documents with no words or no id never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the standard mix. A document appears once per epoch that uses it; those with no words are dropped."""
    return apply_with_passthrough(
        docs, ["doc_id", "text", "lang", "source"], standard_mix
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and round-trip check result. Null text has no tokens."""
    encoded = (
        Tokenizer.load(spark)
        .encode_verified(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trips"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("mixing", mix_to_target_weights),
    ("tokenization", tokenize),
]


@keeping_only_the_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
