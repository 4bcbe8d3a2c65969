"""Predefined jobs that each apply one operator, with production settings, to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
    when,
)

from rostermart.functions.names import unique_column_name
from rostermart.llm.columns import expand_struct
from rostermart.llm.digests import token_digests
from rostermart.llm.embedding_dedup import embedding_classes
from rostermart.llm.jaccard_join import jaccard_classes
from rostermart.llm.language import fit_language_model, identify_language
from rostermart.llm.line_dedup import remove_repeated_lines
from rostermart.llm.mixing import MixLevel, MixConfig, mix_sources
from rostermart.llm.pii import DETECTORS, scan_pii
from rostermart.llm.quality import BASE_RULES, apply_quality_rules
from rostermart.llm.secret_scan import LITERAL_KINDS, scan_secrets
from rostermart.llm.spans import listed
from rostermart.llm.tokenization import Tokenizer

# The sources of each curated domain. Any other source defaults to web.
DOMAIN_SOURCES = {
    "books": ("src12", "src13", "src14"),
    "news": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 50, "books": 20, "news": 15, "science": 15}
LANGUAGE_WEIGHTS = {"en": 50, "de": 18, "fr": 18, "es": 14}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, its `base_failed` and `kept` flags, and the rules it failed."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *signals,
        base_failed.alias("base_failed"),
        "kept",
        _comma_separated("failed_rules"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a checksum of pattern matches, and all spans, including validated ones."""
    return _build_span_report(
        scan_secrets(read_table(spark, data_dir, "documents")), "secrets", LITERAL_KINDS
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a checksum of literal matches, and all spans, including obfuscated ones."""
    return _build_span_report(
        scan_pii(read_table(spark, data_dir, "documents")), "pii", tuple(DETECTORS)
    )


def close_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 90% Jaccard similarity of three-word shingles."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen three-line windows, and the number of lines removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component and link count at 0.95 cosine similarity, and whether it is the representative."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of the standard mix, with one row per sampled document and epoch."""
    mixed = standard_mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id",
        _source_domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
        "draw",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    predictions = with_predicted_language(read_table(spark, data_dir, "documents"))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and checksums of its token ids and their decoded bytes."""
    tokenizer = Tokenizer.load(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return expand_struct(docs, token_digests(tokenizer.ids_of("text"), tokenizer)).drop(
        "text"
    )


def with_predicted_language(docs: DataFrame) -> DataFrame:
    """Fit a language classifier on the training split and add its predictions to all documents."""
    return identify_language(docs, fit_language_model(docs.where(~_is_held_out())))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Sample as many tokens as the corpus has, by domain, language and source, using each document at most twice."""
    domain_col = unique_column_name(docs, "domain")
    levels = [
        MixLevel(domain_col, DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS),
        MixLevel("source"),
    ]
    return mix_sources(
        docs.withColumn(domain_col, _source_domain()), MixConfig(levels, max_epochs=2)
    ).drop(domain_col)


def _source_domain() -> Column:
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return domain


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _comma_separated(array_col: str) -> Column:
    return array_join(array_col, ",").alias(array_col)


def _build_span_report(
    scanned: DataFrame, spans_col: str, kinds: tuple[str, ...]
) -> DataFrame:
    literal_spans = F.filter(spans_col, lambda span: span["literal"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(literal_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checksum = sha2(listed(literal_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, kinds),
        checksum,
        listed(col(spans_col)).alias("spans"),
    )
