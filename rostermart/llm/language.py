"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu et al., "Can Characters Reveal Your
Native Language?", 2014): the number of character n-grams, up to a maximum length, that two texts
share, normalized so that a text has similarity 1 with itself. The Nystroem method restricts the
solution to a few landmark texts, and one regression is fitted per language (one-vs-rest).

Training reads a sample of bounded size. Scoring reads every character of every text, without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    make_valid_utf8,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from rostermart.llm.arrays import (
    pack_list_array,
    row_lengths,
    sorted_distinct,
    unpack_list_array,
)
from rostermart.llm.columns import null_to_empty, expand_struct
from rostermart.llm.overlaps import intersection_sizes
from rostermart.llm.runtime import prepare_workers
from rostermart.sources.scratch import materialized

UNDETERMINED = "und"

# N-grams are hashed to this many bits. A model takes 1 MB per language, and a landmark at most 1 MB.
NGRAM_HASH_BITS = 18

# The longest n-grams are also hashed to this many bits, for a 4 MB lookup table of those seen in training.
SPELLING_BITS = 22

# Pseudocount of known n-grams added to each text, so that one rare word doesn't dominate a short text's score.
FAMILIARITY_SMOOTHING = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for fitting a model.

    At most `texts_per_language` distinct texts are sampled for each of at most `max_languages`
    labels; more labels raise an error. The `landmarks` are taken evenly from the languages' samples.
    """

    texts_per_language: int = 1000
    max_languages: int = 256
    landmarks: int = 512
    longest_gram: int = 4
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Orthography:
    """Letter and n-gram vocabulary of the training sample, used to detect unseen languages and noise.

    `alphabet` holds the code points of its letters, and `is_known` flags its n-gram hashes (see `spellings`).
    `coverage` is the expected fraction of in-vocabulary n-grams in a new text of each language.
    """

    alphabet: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint32))
    is_known: np.ndarray = field(default_factory=lambda: np.empty(0, bool))
    coverage: Mapping[str, float] = field(default_factory=dict)

    def familiarity(self, code_points: np.ndarray, language: str, max_n: int) -> float:
        """Return the fraction of known letters times the ratio of observed to expected n-gram coverage (at most 1)."""
        letters = code_points[code_points != _SPACE]
        if not len(letters) or language not in self.coverage:
            return 0.0
        known_mask = self.is_known[spellings(code_points, max_n)]
        known_rate = (np.count_nonzero(known_mask) + FAMILIARITY_SMOOTHING) / (
            len(known_mask) + FAMILIARITY_SMOOTHING
        )
        return (
            np.isin(letters, self.alphabet, kind="table").mean()
            * known_rate
            / max(known_rate, self.coverage[language])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose `weights` have a row per hashed n-gram and a column per language.

    The weights are the landmarks' n-gram matrix times their coefficients. Precomputing this product gives
    the same scores as evaluating the kernel against every landmark, at a cost independent of their number.
    """

    languages: Sequence[str]
    weights: np.ndarray
    orthography: Orthography
    longest_gram: int

    def outputs(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply a batch's sparse, normalized presence matrix by the weights."""
        sizes = row_lengths(ngram_sets)
        nonempty_rows = np.flatnonzero(sizes)
        outputs = np.zeros((len(ngram_sets), len(self.languages)))
        if len(nonempty_rows):
            ngrams = np.concatenate(ngram_sets)
            offsets = (np.cumsum(sizes) - sizes)[nonempty_rows]
            for column, weights in enumerate(self.weights.T):
                outputs[nonempty_rows, column] = np.add.reduceat(
                    weights[ngrams], offsets, dtype=np.float64
                )
        return outputs / np.sqrt(np.maximum(sizes, 1))[:, None]


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. If there are none, the model has no languages."""
    prepare_workers(docs.sparkSession)
    examples = docs.select(
        col(label).alias("label"), make_valid_utf8(text).alias("text")
    )
    examples = examples.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        examples.groupBy("label")
        .agg(approx_count_distinct("text"))
        .take(config.max_languages + 1)
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"{label} has more than {config.max_languages} values")
    languages = sorted(language for language, _ in counts)
    weights = np.zeros((1 << NGRAM_HASH_BITS, len(languages)), np.float32, order="F")
    orthography = Orthography()
    if languages:
        with materialized(
            _sample_per_language(examples, dict(counts), config), "language-sample"
        ) as sample:
            orthography = _fit_orthography(sample)
            landmarks = unpack_list_array(
                sample.orderBy("place", "label")
                .limit(config.landmarks)
                .toArrow()["grams"]
            )
            coefficients = _solve_ridge_regression(
                sample, landmarks, languages, config.ridge
            )
        for ngrams, row in zip(landmarks, coefficients):
            weights[ngrams] += row / np.sqrt(max(len(ngrams), 1))
    return LanguageModel(languages, weights, orthography, config.longest_gram)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1.

    The score is the top language's fraction of all positive regression output, times the text's
    `Orthography.familiarity`, so unseen scripts and random letters score near 0.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Ties are broken by language name. Rows are scored independently, on their text only, and
    none are dropped. Other columns pass through, unless replaced by a result column of the same name.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        normalized_texts = [
            normalized_code_points(raw_text) for raw_text in texts.to_pylist()
        ]
        ngram_sets = [
            ngram_set(code_points, local_model.longest_gram)
            for code_points in normalized_texts
        ]
        outputs = local_model.outputs(ngram_sets)
        undetermined_scores = np.where(row_lengths(ngram_sets) == 0, np.inf, -np.inf)
        label_indices = np.column_stack([outputs, undetermined_scores]).argmax(axis=1)
        confidences = outputs.max(axis=1, initial=0) / outputs.clip(min=0).sum(
            axis=1
        ).clip(min=np.finfo(float).tiny)
        labels = pa.array([*local_model.languages, UNDETERMINED]).take(label_indices)
        predictions = zip(normalized_texts, labels.to_pylist())
        scores = confidences * [
            local_model.orthography.familiarity(
                code_points, label, local_model.longest_gram
            )
            for code_points, label in predictions
        ]
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return expand_struct(docs, predict_language(make_valid_utf8(null_to_empty(text))))


def normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of lowercased letter runs, with one space around each run. Empty if there are no letters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return code_points[:0]
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    return np.where(is_letter, code_points, _SPACE)[keep_mask]


def ngram_set(code_points: np.ndarray, max_n: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of an array from `normalized_code_points`."""
    return sorted_distinct(
        np.concatenate(_ngram_hashes(code_points, max_n)) >> (32 - NGRAM_HASH_BITS)
    ).view(np.int32)


def spellings(code_points: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram of length `n` at each position of an array from `normalized_code_points`."""
    return _ngram_hashes(code_points, n)[-1] >> (32 - SPELLING_BITS)


def presence_kernel(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the kernel matrix between two lists of n-gram sets."""
    return intersection_sizes(left, right) / np.sqrt(
        np.maximum(np.outer(row_lengths(left), row_lengths(right)), 1)
    )


def _ngram_hashes(code_points: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return the 32-bit hash of the n-gram at every position, for each length from 1 to `max_n`."""
    hashes = []
    state = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_n):
        state = ((state ^ (state >> 15))[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        hashes.append(state)
    return hashes


def _sample_per_language(
    examples: DataFrame, distinct_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample each language's texts with the smallest hashes, returning their features and hash rank (`place`).

    The scan prefilters to about twice the target sample size, so a large language doesn't skew the window partitions.
    """

    @arrow_udf("struct<grams: array<int>, letters: array<int>, spellings: array<int>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        normalized_texts = [normalized_code_points(text) for text in texts.to_pylist()]
        ngrams = pack_list_array(
            [
                ngram_set(code_points, config.longest_gram)
                for code_points in normalized_texts
            ],
            np.int32,
        )
        letters = pack_list_array(
            [sorted_distinct(code_points) for code_points in normalized_texts], np.int32
        )
        longest_ngrams = pack_list_array(
            [
                sorted_distinct(spellings(code_points, config.longest_gram))
                for code_points in normalized_texts
            ],
            np.int32,
        )
        return pa.StructArray.from_arrays(
            [ngrams, letters, longest_ngrams], ["grams", "letters", "spellings"]
        )

    sampling_rates = [
        2 * config.texts_per_language / max(count, 1)
        for count in distinct_counts.values()
    ]
    sampling_rate = map_from_arrays(lit(list(distinct_counts)), lit(sampling_rates))[
        col("label")
    ]
    uniform_hash = shiftrightunsigned(xxhash64(lit(config.seed), "text"), 1) / 2.0**63
    rank = row_number().over(Window.partitionBy("label").orderBy(uniform_hash, "text"))
    ranked = (
        examples.where(uniform_hash <= sampling_rate)
        .distinct()
        .withColumn("place", rank)
    )
    sample = ranked.where(col("place") <= config.texts_per_language)
    return expand_struct(sample, extract_features("text")).drop("text")


def _fit_orthography(sample: DataFrame) -> Orthography:
    """Build the sample's vocabulary and a Good-Turing estimate of each language's n-gram coverage.

    The rate of unseen n-grams in a new text is estimated from those that occur in only one sampled text.
    Coverage is low for scripts with thousands of characters, so their texts aren't mistaken for noise.
    """

    def collect_distinct(column: str) -> np.ndarray:
        return (
            sample.select(explode(column))
            .distinct()
            .toArrow()[0]
            .to_numpy()
            .astype(np.uint32)
        )

    doc_frequencies = (
        sample.select("label", explode_outer("spellings").alias("gram"))
        .groupBy("label", "gram")
        .count()
    )
    coverage = doc_frequencies.groupBy("label").agg(
        expr("1 - count_if(count = 1) / sum(count)")
    )
    is_known = np.zeros(1 << SPELLING_BITS, bool)
    is_known[collect_distinct("spellings")] = True
    return Orthography(collect_distinct("letters"), is_known, dict(coverage.collect()))


def _solve_ridge_regression(
    sample: DataFrame,
    landmarks: list[np.ndarray],
    languages: list[str],
    l2_penalty: float,
) -> np.ndarray:
    """Return the landmark coefficients. Executors sum the normal equations, and the driver solves the small system."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    n_landmarks = len(landmarks)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            kernel = presence_kernel(
                unpack_list_array(batch["grams"]), broadcast_landmarks.value
            )
            targets = np.equal.outer(
                batch["label"].to_numpy(zero_copy_only=False),
                np.array(languages, object),
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch(
            {
                "landmark": np.arange(n_landmarks),
                "terms": pack_list_array(sums, np.float64),
            }
        )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "landmark": rows["landmark"][:1],
                "terms": pack_list_array(
                    [sum(unpack_list_array(rows["terms"]))], np.float64
                ),
            }
        )

    schema = "landmark long, terms array<double>"
    sums_df = (
        sample.mapInArrow(accumulate_normal_equations, schema)
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
    )
    sums = np.array(unpack_list_array(sums_df.toArrow().sort_by("landmark")["terms"]))
    broadcast_landmarks.destroy()

    # In the basis that whitens the landmark kernel matrix, this is ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(presence_kernel(landmarks, landmarks))
    is_significant = eigenvalues > 1e-8
    basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    gram_matrix = basis.T @ sums[:, :n_landmarks] @ basis + l2_penalty * np.eye(
        basis.shape[1]
    )
    return basis @ np.linalg.solve(gram_matrix, basis.T @ sums[:, n_landmarks:])
