"""Jobs that run the operators on the full tables of a data directory, each returning a report with one row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
)

from sigsieve.llm import chat, mixing
from sigsieve.llm.decontamination import summarise_contamination
from sigsieve.llm.expressions import in_fold, null_to_empty
from sigsieve.llm.filter_audit import audit_filter_orders, update_mask_counts
from sigsieve.llm.jaccard_join import find_similarity_components
from sigsieve.llm.language import fit_language_model, identify_language
from sigsieve.llm.lattice import Vocabulary
from sigsieve.llm.line_dedup import (
    LineDedupRule,
    apply_keep_bitmaps,
    build_keep_bitmaps,
)
from sigsieve.llm.neighbours import find_nearest_neighbours
from sigsieve.llm.pseudonyms import pseudonymise
from sigsieve.llm.quality import fit_quality_model, score_quality
from sigsieve.llm.repeated_passages import PassageDedupRule, remove_repeated_passages
from sigsieve.llm.segments import SimilarityRule
from sigsieve.llm.tables import (
    broadcast_if_small,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from sigsieve.llm.token_archive import read_token_archive, write_token_archive
from sigsieve.llm.vector_codes import QuantizationConfig, encode_vectors, fit_codebooks
from sigsieve.operators.joins import lookup_join
from sigsieve.runtime import checkpoint_dataframe, resolve_output_dir
from sigsieve.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MIX_RECIPE = mixing.Recipe(weights=(5, 2, 1), volume=1.5, max_epochs=2)
PSEUDONYM_SECRET_CONF = "spark.sigsieve.pseudonym.secret"


def token_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token archive and return its index: doc_id, start, n_tokens, ids_crc32."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_archive(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return read_token_archive(spark, path, with_ids=False)


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each text using `key`, falling back to the session's `PSEUDONYM_SECRET_CONF` value."""
    pseudonymised = pseudonymise(
        read_documents(spark, data_dir),
        key or spark.conf.get(PSEUDONYM_SECRET_CONF, None),
    )
    return pseudonymised.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 3-word shingles have at least 90% Jaccard similarity."""
    return find_similarity_components(
        read_documents(spark, data_dir), SimilarityRule(shingle_words=3, percent=90)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for a few changed words."""
    return summarise_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after long lines found in five or more documents are removed from all but the last."""
    docs = read_documents(spark, data_dir)
    deduped = apply_keep_bitmaps(
        docs,
        build_keep_bitmaps(
            docs, LineDedupRule(min_chars=40, min_documents=5, keep_last=True)
        ),
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked `held_out`, are excluded from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY_FILE, tokenizer_dir)
    )
    model = fit_language_model(docs.filter(~col("held_out")), vocabulary)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse each back and return counts and digests of its turns and its loss-mask text.

    SHA-256 digests can't be combined across parts, so the few multipart conversations are reassembled for this check.
    """

    def concat_parts(field: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", field)))[field], ""
        ).alias(field)

    loss_text = chat.extract_loss_text(col("formatted"), col("loss_spans")).alias(
        "masked"
    )
    parts = chat.format_conversations(turns).select(
        "conv_id", "part", "formatted", loss_text
    )
    multipart_ids = checkpoint_dataframe(
        parts.filter("part = 1").select(col("conv_id").alias("long_id"))
    )
    multipart_ids = broadcast_if_small(multipart_ids, 64 * multipart_ids.count())
    same_id = col("conv_id").eqNullSafe(col("long_id"))
    reassembled = (
        parts.join(multipart_ids, same_id, "left_semi")
        .groupBy("conv_id")
        .agg(concat_parts("formatted"), concat_parts("masked"))
    )
    conversations = (
        parts.join(multipart_ids, same_id, "left_anti").drop("part").union(reassembled)
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.withColumn("turns", chat.parse_turns(col("formatted"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training texts, with the spans of the assistant's turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, among all embeddings, for every twentieth vec_id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the documents, marked `held_out`, are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under `MIX_RECIPE`."""
    return mixing.count_sampled_words(
        mixing.plan_mix(read_documents(spark, data_dir), MIX_RECIPE)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of any repeated 400-byte string, including the first."""
    deduped = remove_repeated_passages(
        read_documents(spark, data_dir),
        PassageDedupRule(min_bytes=400, keep_first=False),
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report what five filters remove per language at each step, for every ordering of the filters.

    The filters reject texts that are short (A), repetitive (B), uppercase-heavy (C), contain symbols (D) or are
    duplicates (E). Reruns with the same `output_dir` are incremental and read only newly added files.
    """
    labels = read_table(spark, data_dir, "labels")
    audit_dir = f"{resolve_output_dir(spark, output_dir)}/filter_audit"
    return audit_filter_orders(
        update_mask_counts(spark, table_path(data_dir, "documents"), labels, audit_dir)
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a four-byte code, with its squared error and the total squared error of its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(
        vectors, QuantizationConfig(n_parts=4, n_entries=256, n_rounds=4, scale=1024)
    )
    # Wrap the label in a struct to make the join key null-safe.
    encoded = encode_vectors(vectors, codebooks).select(
        "vec_id", "code", "error", struct("label").alias("label")
    )
    encoded = checkpoint_dataframe(encoded)
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"], spread_by="vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )
