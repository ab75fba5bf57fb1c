"""Approximate nearest neighbours by inner product: a join of the queries' probes to the buckets of shared hash tables.

The join's key is the cell, a set of neighbouring buckets, so that a query travels once for all that it probes there. A
vector travels at most once per table and wave, however many queries there are. Each wave of probes leaves a query with
a floor, the score of its last neighbour so far. That tells which bands of norms the next can skip, how far it has to
probe in the others, and which candidates are worth passing on.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    hypot,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from sigsieve.config import require
from sigsieve.llm import bucket_search
from sigsieve.llm.bucket_search import Bands
from sigsieve.llm.stable_hashing import (
    NormBand,
    LshSettings,
    ProbeStage,
    normalise_vectors,
)
from sigsieve.llm.tables import BROADCAST_THRESHOLD_BYTES, broadcast_if_small
from sigsieve.runtime import checkpoint_dataframe, ship_library
from sigsieve.sources.tables import create_literal_table

# The norms within a band differ by less than this factor.
BAND_RATIO = 1.5
_CELL_KEY_COLUMNS = ["table", "cell"]
# What a cell or a bucket takes in a broadcast.
_KEY_BYTES = 64
_MAX_TASKS = 100_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    hashing: LshSettings = LshSettings(),
    cell_rows: int = 16_384,
    sample_queries: int = 32,
    n_scored: Accumulator | None = None,
) -> DataFrame:
    """Each query's `k` nearest vectors found: query_id, rank from 1, vec_id, and score, their exact inner product.

    Both tables have vec_id and embedding, and a query never finds its own id. Every vector is indexed; only the widths
    of the buckets are fitted, on `sample_queries` queries of each length. A cell of more than `cell_rows` vectors is
    split by id, and a task holds one part at a time. `n_scored`, if given, counts the pairs that are scored.

    Ties go to the smaller vec_id, and a query with fewer than `k` candidates gets them all. Rows take no part if their
    id is null or their vector is null, zero or has a null or non-finite component. Only vectors of equal length are
    compared. Of rows that share an id and a length, the one with the greatest vector counts. Other columns are ignored,
    and if either table is empty so is the result.
    """
    require(
        k > 0 and cell_rows > 0 and sample_queries > 0,
        "k, cell_rows and sample_queries must be positive",
    )
    ship_library(vectors.sparkSession)
    kinds = {
        rows.schema["embedding"].dataType.simpleString() for rows in (vectors, queries)
    }
    kind = "array<float>" if kinds == {"array<float>"} else "array<double>"
    vectors, queries = _prepare_valid_vectors(vectors, kind), _prepare_valid_vectors(
        queries, kind
    )

    sizes = sorted(
        vectors.groupBy("length", "level").agg(F.max("norm"), F.count("*")).collect()
    )
    reaches = _sample_kth_scores(vectors, queries, k, sample_queries)
    bands = {
        (length, level): NormBand.fitted(
            hashing,
            number,
            length,
            radius,
            2 * n_rows / cell_rows,
            reaches.get(length, []),
        )
        for number, (length, level, radius, n_rows) in enumerate(sizes)
    }
    # A cell is much more work than its bytes suggest, so cells are kept from being merged into few tasks.
    n_cells = math.ceil(hashing.tables * sum(size[-1] for size in sizes) / cell_rows)
    n_tasks = min(
        max(n_cells, vectors.sparkSession.sparkContext.defaultParallelism), _MAX_TASKS
    )
    index = _LshIndex(
        vectors,
        kind,
        bands,
        _find_skewed_cells(vectors, bands, cell_rows),
        n_tasks,
        k,
        n_scored,
    )

    best = create_literal_table(
        vectors.sparkSession,
        [],
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    for wave in ProbeStage:
        floors = best.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        informed = queries.join(floors.hint("merge"), "vec_id", "left").fillna(
            -math.inf, "floor"
        )
        found = index.probe(informed.sortWithinPartitions("length"), wave)
        if found is not None:
            best = checkpoint_dataframe(
                _merge_top_k(best.drop("rank").unionByName(found), k)
            )
    return best


@dataclass(frozen=True)
class _LshIndex:
    vectors: DataFrame
    kind: str
    bands: Bands
    hot_cells: DataFrame
    n_tasks: int
    k: int
    n_scored: Accumulator | None

    def probe(self, queries: DataFrame, wave: ProbeStage) -> DataFrame | None:
        """The queries' best `k` in each cell that they visit, if they visit any.

        Only visited tables are filled and, if the probes are few enough to be broadcast, only visited buckets.
        """
        addressed = f"table bigint, cell bigint, vec_id bigint, embedding {self.kind}"
        address = partial(bucket_search.address_queries, bands=self.bands, wave=wave)
        probes = queries.mapInArrow(
            address, f"{addressed}, buckets array<bigint>, floor double"
        )
        n_probes = dict(probes.groupBy("table").agg(F.sum(F.size("buckets"))).collect())
        if not n_probes:
            return None
        address = partial(
            bucket_search.address_vectors, bands=self.bands, tables=list(n_probes)
        )
        members = self.vectors.mapInArrow(address, f"{addressed}, bucket bigint")
        if sum(n_probes.values()) * _KEY_BYTES <= BROADCAST_THRESHOLD_BYTES:
            visited = probes.select("table", explode("buckets").alias("bucket"))
            members = members.join(broadcast(visited), ["table", "bucket"], "left_semi")

        n_salts = coalesce("n_salts", lit(1))
        members = members.join(self.hot_cells, _CELL_KEY_COLUMNS, "left").withColumn(
            "salt", pmod(xxhash64("vec_id"), n_salts)
        )
        every_salt = explode(sequence(lit(0), n_salts - 1))
        probes = probes.join(self.hot_cells, _CELL_KEY_COLUMNS, "left").withColumn(
            "salt", every_salt
        )
        met = members.unionByName(probes, allowMissingColumns=True).drop("n_salts")
        met = met.repartition(self.n_tasks, *_CELL_KEY_COLUMNS, "salt").withColumn(
            "is_query", col("bucket").isNull()
        )
        return met.sortWithinPartitions(
            *_CELL_KEY_COLUMNS, "salt", "is_query", "bucket"
        ).mapInArrow(
            partial(bucket_search.score_cells, k=self.k, n_scored=self.n_scored),
            "query_id bigint, vec_id bigint, score double",
        )


def _prepare_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    """A row per id and `length` that takes part, with its `norm` and that norm's `level`."""
    rows = rows.select(col("vec_id").cast("long"), col("embedding").cast(kind))
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    rows = rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    rows = rows.groupBy("vec_id", F.size("embedding").alias("length")).agg(
        F.max("embedding").alias("embedding")
    )
    norm = aggregate("embedding", lit(0.0), lambda so_far, x: hypot(so_far, x))
    rows = rows.withColumn("norm", least(norm, lit(sys.float_info.max)))
    rows = rows.withColumn("level", floor(log(BAND_RATIO, "norm") + 0.5))
    return checkpoint_dataframe(rows.sortWithinPartitions("length", "level"))


def _sample_kth_scores(
    vectors: DataFrame, queries: DataFrame, k: int, n_queries: int
) -> dict[int, list[float]]:
    """By length, the scores of the last neighbours of some queries scaled to norm 1, which may also find themselves."""
    draw = row_number().over(
        Window.partitionBy("length").orderBy(xxhash64("vec_id"), "vec_id")
    )
    drawn = queries.withColumn("draw", draw).filter(col("draw") <= n_queries)
    by_length = drawn.groupBy("length").agg(collect_list("embedding")).collect()
    sample = {
        length: normalise_vectors(np.array(rows))[0] for length, rows in by_length
    }
    scan = partial(bucket_search.sample_scores, sample=sample, k=k + 1)
    scores = vectors.mapInArrow(scan, "length bigint, query_no bigint, score double")
    rank = row_number().over(
        Window.partitionBy("length", "query_no").orderBy(desc("score"))
    )
    last = scores.withColumn("rank", rank).filter(col("rank") == k + 1)
    return dict(last.groupBy("length").agg(collect_list("score")).collect())


def _find_skewed_cells(vectors: DataFrame, bands: Bands, cell_rows: int) -> DataFrame:
    """The cells of more than `cell_rows` vectors, with the number of parts that each needs, `n_salts`."""
    count = partial(bucket_search.count_cells, bands=bands)
    counts = vectors.mapInArrow(
        count, "table bigint, cell bigint, n_rows bigint"
    ).groupBy(*_CELL_KEY_COLUMNS)
    hot = checkpoint_dataframe(
        counts.agg(ceil(F.sum("n_rows") / cell_rows).alias("n_salts")).filter(
            "n_salts > 1"
        )
    )
    return broadcast_if_small(hot, hot.count() * _KEY_BYTES)


def _merge_top_k(found: DataFrame, k: int) -> DataFrame:
    """Merge the tables' candidates. A pair that met in several has one score, and so one rank."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        found.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
