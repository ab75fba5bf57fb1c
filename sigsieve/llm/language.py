"""Language identification with unigram models over a public subword vocabulary, marginalised over all segmentations.

Each language has its own probability for every piece. A text's likelihood is the sum over all its segmentations into
pieces, computed with the forward algorithm. No piece spans two words, so the sum factorises into a product over words,
and each distinct word in a batch is scored once.

The posterior only ranks the languages seen in training, and is near 1 even for a text in none of them. Each text
therefore also gets a coverage: the byte-weighted fraction of its words that are more likely under some language than
under a baseline of uniformly random letters or pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from sigsieve.llm.arrays import map_slices, split_batches
from sigsieve.llm.lattice import Lattice, Vocabulary, split_letter_words
from sigsieve.llm.tables import scratch_tables
from sigsieve.runtime import ship_library

UNDETERMINED = "und"
# Matches ASCII tokens that contain a digit or look like an e-mail address or URL, as these belong to no language.
_NON_LANGUAGE_PATTERN = r"[!-~]*(?:[0-9@]|://|www\.)[!-~]*"
_SMOOTHING = 0.01
# Log probability of a byte drawn uniformly from the 26 letters and the space.
_UNIFORM_LOG_PROB = -np.log(27)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse per-language piece counts: `counts` holds the values for the sorted flat indices in `cells`.

    A flat index is `language * n_pieces + piece`. Only nonzero counts are stored, so a rare label takes little space.
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    def log_probs(self, language_idx: int) -> np.ndarray:
        """Return the smoothed log probability of each piece for the language at `language_idx`."""
        n_pieces = len(self.vocabulary.pieces)
        language_slice = slice(
            *self.cells.searchsorted(
                [language_idx * n_pieces, (language_idx + 1) * n_pieces]
            )
        )
        smoothed = (
            np.bincount(
                self.cells[language_slice] % n_pieces,
                self.counts[language_slice],
                n_pieces,
            )
            + _SMOOTHING
        )
        return np.log(smoothed / smoothed.sum())

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its posterior probability, and the text's coverage."""
        words, offsets = _split_lowercase_words(texts)
        lattice = Lattice(words.dictionary, self.vocabulary)
        word_idx = words.indices.to_numpy().astype(np.intp)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        word_bytes = pc.binary_length(words.dictionary).to_numpy() + 1.0
        n_pieces = len(self.vocabulary.pieces)
        baseline = np.maximum(
            word_bytes * _UNIFORM_LOG_PROB,
            lattice.log_likelihoods(np.full(n_pieces, -np.log(n_pieces))),
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_idx, word_values[word_idx], len(texts))

        best_idx = np.full(len(texts), len(self.languages))
        is_covered = np.zeros(len(word_bytes), bool)
        max_log_joint = log_evidence = np.full(len(texts), -np.inf)
        for language_idx, log_prior in enumerate(self.log_priors):
            word_log_probs = lattice.log_likelihoods(self.log_probs(language_idx))
            log_joint = sum_per_text(word_log_probs) + log_prior
            best_idx[log_joint > max_log_joint] = language_idx
            max_log_joint = np.maximum(max_log_joint, log_joint)
            log_evidence = np.logaddexp(log_evidence, log_joint)
            is_covered |= word_log_probs > baseline

        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx[~has_letter], score = len(self.languages), np.zeros(len(texts))
        is_identified = best_idx < len(self.languages)
        score[is_identified] = np.exp(
            max_log_joint[is_identified] - log_evidence[is_identified]
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        coverage = sum_per_text(word_bytes * is_covered) / sum_per_text(
            word_bytes
        ).clip(1)
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), score, coverage], ["lang_pred", "score", "coverage"]
        )


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_letter_words(texts)
    lowercased = pc.utf8_lower(words.dictionary.cast(pa.large_string()))
    return pa.DictionaryArray.from_arrays(words.indices, lowercased), offsets


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, n_iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities to `text` and `lang` of all rows with `n_iterations` of expectation maximisation (EM).

    Words are counted once. Each iteration then aggregates their expected piece counts on the executors and collects
    only the sums, at most one per language and piece. Rows without text or language contribute no piece counts,
    duplicate rows count each time, and with no labelled rows the model has no languages. The number of languages is
    unbounded; prediction time grows linearly with it.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labelled = docs.select("lang", "text").filter(col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = tuple(doc_counts)
    n_pieces = len(vocabulary.pieces)
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    model = LanguageModel(
        vocabulary, languages, log_priors, np.empty(0, np.int64), np.empty(0)
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets = _split_lowercase_words(batch["text"])
            language_idx = np.repeat(
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy(),
                np.diff(offsets),
            )
            pair_keys = (
                words.indices.to_numpy().astype(np.int64) * len(languages)
                + language_idx
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            word_texts = words.dictionary.take(pair_keys // len(languages)).cast(
                pa.string()
            )
            yield pa.record_batch(
                {
                    "language": pair_keys % len(languages),
                    "text": word_texts,
                    "n": counts,
                }
            )

    def run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
        broadcast_model = spark.sparkContext.broadcast(model)

        def compute_expected_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, 1 << 20):
                for language_idx in pc.unique(batch["language"]).to_pylist():
                    language_rows = batch.filter(
                        pc.equal(batch["language"], language_idx)
                    )
                    lattice = Lattice(
                        language_rows["text"], broadcast_model.value.vocabulary
                    )
                    counts = lattice.expected_counts(
                        broadcast_model.value.log_probs(language_idx),
                        language_rows["n"].to_numpy(),
                    )
                    piece_ids = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "cell": language_idx * n_pieces + piece_ids,
                            "n": counts[piece_ids],
                        }
                    )

        totals = (
            word_counts.mapInArrow(compute_expected_counts, "cell bigint, n double")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
        )
        totals = totals.toArrow().sort_by("cell")
        broadcast_model.destroy()
        return replace(
            model, cells=totals["cell"].to_numpy(), counts=totals["n"].to_numpy()
        )

    with scratch_tables(spark) as materialise:
        word_counts = labelled.mapInArrow(
            count_words, "language bigint, text string, n bigint"
        )
        word_counts = materialise(
            word_counts.groupBy("language", "text")
            .agg(F.sum("n").alias("n"))
            .sortWithinPartitions("language")
        )
        for _ in range(n_iterations if languages else 0):
            model = run_em_step(model, word_counts)
    return model


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, ignored: str | None = None
) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, coverage double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_slices(
            broadcast_model.value.predict,
            pc.replace_substring_regex(texts, ignored, " ") if ignored else texts,
        )

    return predict("text")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and `score`, its posterior probability.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties go
    to the language that sorts first. Rows are scored independently, without a shuffle, so duplicate rows and empty
    tables need no special handling. Existing `lang_pred` and `score` columns are replaced; all others are preserved.
    Each text is held in memory by a single task, and the cost is linear in its length.
    """
    predictions = docs.withColumn(
        "lang_pred", _build_prediction_column(docs.sparkSession, model)
    )
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang_pred"), "score": col("lang_pred.score")}
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows whose text has a score above `min_score` and a coverage of at least `min_coverage`.

    Numbers, codes and addresses are ignored when scoring. Regardless of length, a text is dropped if it is null, has
    no letters outside those tokens, is tied between languages, or is mostly gibberish or in an unknown language.
    """
    prediction = _build_prediction_column(
        docs.sparkSession, model, ignored=_NON_LANGUAGE_PATTERN
    )
    return docs.filter(
        (prediction["score"] > min_score) & (prediction["coverage"] >= min_coverage)
    )
