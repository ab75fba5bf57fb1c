"""Document quality scoring with a byte-level convolutional network (`byte_net`)."""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from sigsieve.llm.arrays import map_slices
from sigsieve.llm.byte_net import ByteNet, NetSettings, train
from sigsieve.llm.expressions import null_to_empty
from sigsieve.runtime import ship_library
from sigsieve.sources.tables import create_literal_table


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetSettings = NetSettings(),
    sample_documents: int = 8_000,
    sample_bytes: int = 32 << 20,
) -> ByteNet:
    """Train a quality model on a pseudorandom sample of `docs` (doc_id, text) joined to `labels` (doc_id, quality).

    The sample holds at most `sample_documents` untruncated texts and `sample_bytes` in total, and training runs in a
    single task. Sampling uses ids and lengths, so only the sampled texts are shuffled, and it does not depend on how
    the inputs are partitioned.

    Labels other than 0 and 1 and rows with a null id are ignored, and a null text is treated as empty. Duplicate rows
    count once, and conflicting labels resolve to 0. If there are no labelled documents, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    lengths = texts.select("doc_id", "text_hash", octet_length("text").alias("n_bytes"))
    candidates = (
        lengths.join(valid_labels, "doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "text_hash")
    )

    selected, remaining_bytes = [], sample_bytes
    for row in candidates.limit(sample_documents).collect():
        if row.n_bytes <= remaining_bytes:
            selected.append((row.doc_id, row.text_hash, row.quality, len(selected)))
            remaining_bytes -= row.n_bytes
    selected = create_literal_table(
        docs.sparkSession,
        selected,
        "doc_id bigint, text_hash bigint, quality int, place int",
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("place")
        model = train(
            sample["text"].combine_chunks(), sample["quality"].to_numpy(), settings
        )
        return pa.table({"net": [pickle.dumps(model)]})

    ship_library(docs.sparkSession)
    sample = texts.join(broadcast(selected), ["doc_id", "text_hash"]).distinct()
    model_rows = sample.groupBy().applyInArrow(fit, "net binary").collect()
    return (
        pickle.loads(model_rows[0].net) if model_rows else ByteNet.untrained(settings)
    )


def score_quality(docs: DataFrame, model: ByteNet, threshold: float = 0.5) -> DataFrame:
    """Add `score`, the probability that the full `text` has label 1, and `predicted`, 1 if `score` >= `threshold`.

    A null text is scored like an empty one, as a single chunk of padding. Rows are scored independently, without a
    shuffle, so duplicate rows and empty inputs need no special handling. Other columns are preserved, but existing
    `score` and `predicted` columns are overwritten.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return map_slices(lambda batch: pa.array(model.probabilities(batch)), texts)

    scored = docs.withColumn("score", predict_probability("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
