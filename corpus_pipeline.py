"""Build a token archive from raw documents: language filtering, near-deduplication, decontamination, mixing, encoding.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, regardless of their names, and return an empty DataFrame for empty input. Texts are never split or
truncated: each is processed in full by one task at a time, at a cost linear in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sigsieve.llm import jobs
from sigsieve.llm.decontamination import drop_contaminated
from sigsieve.llm.jaccard_join import drop_near_duplicates
from sigsieve.llm.language import fit_language_model, filter_by_language_confidence
from sigsieve.llm.lattice import Vocabulary
from sigsieve.llm.mixing import build_mixed_documents, plan_mix
from sigsieve.llm.segments import SimilarityRule
from sigsieve.llm.tables import (
    limit_arrow_batch_bytes,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from sigsieve.llm.token_archive import read_token_archive, write_token_archive
from sigsieve.runtime import resolve_output_dir
from sigsieve.sources.tables import materialize_table


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in the corpus's labelled languages and score above 50% for one of them.

    Null and empty texts are dropped, as are ties between languages. Rows with a null `lang` are excluded from training
    but still scored. Duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_bytes(spark)
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path(jobs.LANGUAGE_VOCABULARY_FILE)
    )
    return filter_by_language_confidence(
        docs, fit_language_model(docs, vocabulary), min_score=0.5, min_coverage=0.5
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each cluster of near-duplicates (80% Jaccard similarity on 5-word shingles).

    Null and empty texts never match and are kept. All rows that share the smallest doc_id are kept.
    """
    limit_arrow_batch_bytes(spark)
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Null and empty texts are kept, as are rows without a doc_id. If a row is contaminated, all rows with its doc_id
    are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving doc_id, so that each source approximates its target.

    Null and empty texts have no words and are dropped. A null source is treated as a separate source, and duplicate
    rows count as one document.
    """
    return build_mixed_documents(docs, plan_mix(docs, jobs.MIX_RECIPE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token archive to the shared output directory and return its documents, with its path in `archive`.

    A null or empty text encodes to just the end-of-text token. Every row is written; rows with the same id are ordered
    by text, nulls last.
    """
    limit_arrow_batch_bytes(spark)
    path = f"{resolve_output_dir(spark)}/tokens"
    write_token_archive(docs, path, resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    return read_token_archive(spark, path, with_ids=False).withColumn(
        "archive", lit(path)
    )


STAGES = [
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output under its name."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(
            stage(spark, docs, sf_dir), f"{base_dir}/{name}.parquet"
        )
    return docs
