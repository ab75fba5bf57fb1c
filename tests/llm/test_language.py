import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigsieve.llm import jobs
from sigsieve.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_confidence,
)
from sigsieve.llm.lattice import Lattice, Vocabulary
from sigsieve.llm.tables import read_documents, resolve_tokenizer_path
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_rows_equal, plan_of, read_records
from tests.llm.corpus import documents, with_conflicting_columns

VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode()])
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces))))
WORDS = ["a", "abab", "babbaba", "zé", "abababab"]


def enumerate_segmentations(data):
    if not data:
        return [()]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if data.startswith(piece)
    ]
    return [
        (piece_id, *tail)
        for piece_id, piece in prefixes
        for tail in enumerate_segmentations(data[len(piece) :])
    ]


def weighted_segmentations(word):
    return {
        piece_ids: math.exp(LOG_PROBS[list(piece_ids)].sum())
        for piece_ids in enumerate_segmentations(f" {word}".encode())
    }


def test_forward_pass_sums_over_all_segmentations():
    expected = [math.log(sum(weighted_segmentations(word).values())) for word in WORDS]
    assert Lattice(pa.array(WORDS), VOCABULARY).log_likelihoods(
        LOG_PROBS
    ) == pytest.approx(expected)


def test_expected_counts_are_weighted_over_all_segmentations():
    occurrences = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(LOG_PROBS))
    for word, n in zip(WORDS, occurrences, strict=True):
        segmentations = weighted_segmentations(word)
        for piece_ids, probability in segmentations.items():
            np.add.at(
                expected, list(piece_ids), n * probability / sum(segmentations.values())
            )
    assert Lattice(pa.array(WORDS), VOCABULARY).expected_counts(
        LOG_PROBS, occurrences
    ) == pytest.approx(expected)


def test_very_long_word_is_not_truncated():
    space_log_prob, letter_log_prob = (
        LOG_PROBS[VOCABULARY.pieces.index(piece)] for piece in (b" ", b"z")
    )
    (actual,) = Lattice(pa.array(["z" * 300_000]), VOCABULARY).log_likelihoods(
        LOG_PROBS
    )
    assert actual == pytest.approx(space_log_prob + 300_000 * letter_log_prob)


@pytest.mark.parametrize("parts", [["ab"], ["a", "b"], ["a", "b", "b", "é", "z"]])
def test_long_words_match_reference_forward_algorithm(parts):
    words = [
        "".join(random.Random(n).choices(parts, k=n)) for n in (1_000, 3, 129, 300)
    ]
    for word, actual in zip(
        words,
        Lattice(pa.array(words), VOCABULARY).log_likelihoods(LOG_PROBS),
        strict=True,
    ):
        data, log_alphas = f" {word}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            suffixes = [
                (piece, p)
                for piece, p in zip(VOCABULARY.pieces, LOG_PROBS)
                if data.endswith(piece, 0, end)
            ]
            log_alphas.append(
                np.logaddexp.reduce(
                    [log_alphas[end - len(piece)] + p for piece, p in suffixes]
                )
            )
        assert actual == pytest.approx(log_alphas[-1], rel=1e-12)


def fitted(spark, rows):
    return fit_language_model(
        with_conflicting_columns(
            create_literal_table(spark, rows, "lang string, text string"), "n"
        ),
        VOCABULARY,
    )


def test_predictions_for_edge_case_rows(spark):
    model = fitted(
        spark,
        [
            ("x", "abab aba"),
            ("y", "éé zé"),
            ("y", "éé zé"),
            ("x", None),
            (None, "éé " * 50),
        ],
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 — !", "und"),
        ("ABAB", "x"),
        ("ABAB", "x"),
        ("ÉÉ", "y"),
    ]
    cases.append(("aba " * 1_000 + "zé " * 200_000, "y"))
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(text for text, _ in cases)), "lang_pred", "score"
    )
    rows = sorted(identify_language(docs_df, model).collect())
    assert [row.lang_pred for row in rows] == [language for _, language in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert_rows_equal(
        filter_by_language_confidence(docs_df, model).drop("text"),
        [(doc_id, "clutter", "clutter") for doc_id in range(3, 7)],
    )


def test_predictions_match_reference_expectation_maximisation(spark):
    rows = [("x", "abab aba ba"), ("x", "abab"), ("y", "babbaba zé bb")]
    joint_probs = {}
    for language, n_rows in Counter(lang for lang, _ in rows).items():
        probs = np.full(len(VOCABULARY.pieces), 1 / len(VOCABULARY.pieces))
        for _ in range(3):
            counts = np.full(len(probs), 0.01)
            for word in " ".join(
                text for lang, text in rows if lang == language
            ).split():
                segmentations = {
                    piece_ids: probs[list(piece_ids)].prod()
                    for piece_ids in enumerate_segmentations(f" {word}".encode())
                }
                for piece_ids, probability in segmentations.items():
                    np.add.at(
                        counts,
                        list(piece_ids),
                        probability / sum(segmentations.values()),
                    )
            probs = counts / counts.sum()
        word_likelihoods = (
            sum(
                probs[list(piece_ids)].prod()
                for piece_ids in enumerate_segmentations(word)
            )
            for word in (b" baba", b" b")
        )
        joint_probs[language] = n_rows * math.prod(word_likelihoods)
    predictions_df = identify_language(
        documents(spark, [(1, "Baba, b")]), fitted(spark, rows)
    ).select("lang_pred", "score")
    assert_rows_equal(
        predictions_df,
        [
            (
                max(joint_probs, key=joint_probs.get),
                max(joint_probs.values()) / sum(joint_probs.values()),
            )
        ],
    )


def test_scales_to_1000_languages(spark):
    model = fitted(
        spark, [(f"l{i}", "abab") for i in range(1_000)] + [("odd one", "zé zé")]
    )
    assert len(model.cells) < 20 * len(model.languages)
    assert (
        identify_language(documents(spark, [(1, "zé")]), model).first().lang_pred
        == "odd one"
    )


def test_ties_are_broken_alphabetically(spark):
    model = fitted(spark, [("y", "abab"), ("x", "abab")])
    assert_rows_equal(
        identify_language(documents(spark, [(1, "ab")]), model), [(1, "ab", "x", 0.5)]
    )


def test_empty_tables(spark):
    model = fitted(spark, [])
    assert_rows_equal(
        identify_language(documents(spark, [(1, "ab")]), model), [(1, "ab", "und", 0.0)]
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_filter_drops_unknown_languages_and_keeps_training_corpus(spark, tiny):
    corpus_df = read_documents(spark, tiny)
    model = fit_language_model(
        corpus_df,
        Vocabulary.from_rank_file(
            resolve_tokenizer_path(jobs.LANGUAGE_VOCABULARY_FILE)
        ),
    )
    assert filter_by_language_confidence(corpus_df, model).count() == corpus_df.count()

    known_text = max(
        (row["text"] for row in read_records(f"{tiny}/documents.parquet")), key=len
    )[:2_000]
    # Synthetic test data: random letters, and sentences in languages that are not in the corpus.
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + "    ", k=6_000)
    )
    sentences = (
        "Сегодня утром шёл дождь. ",
        "今天早上下雨了 ",
        "Wczoraj wieczorem padał deszcz. ",
    )
    unknown_texts = [gibberish, *(9 * sentence for sentence in sentences)]
    docs_df = documents(
        spark,
        enumerate(
            [
                known_text,
                f"{known_text} {gibberish[:500]}",
                f"{known_text} {gibberish}",
                *unknown_texts,
            ]
        ),
    )
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert (
        filter_by_language_confidence(docs_df, model, min_coverage=0).count()
        == docs_df.count()
    )
    assert len(re.findall(r"predict\(", plan_of(filtered_df))) == 1
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (1,)])
    # Synthetic test data: a short text that is mostly an email address.
    assert (
        filter_by_language_confidence(
            documents(spark, [(1, "It is the qzxjkwv.77@mailbox.example.com")]), model
        ).count()
        == 1
    )
    assert filter_by_language_confidence(
        documents(spark, enumerate([gibberish[:70], *sentences])), model
    ).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small, tmp_path
):
    records = read_records(f"{small}/documents.parquet")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in records
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_records = [
        row | {"lang": "hidden"} if row["doc_id"] in true_labels else row
        for row in records
    ]
    pq.write_table(pa.Table.from_pylist(masked_records), tmp_path / "documents.parquet")
    rows = jobs.language_predictions(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(records)
        and {row.doc_id for row in rows if row.held_out} == true_labels.keys()
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert "hidden" not in {row.lang_pred for row in rows}
