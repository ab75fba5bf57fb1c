"""Weighted mixing of data sources in blocks of words, using only native Spark expressions.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks. Each output shard
samples how many of its slots go to each source. A source's blocks are assigned to its slots by a pseudorandom
permutation, a new one for each epoch, and blocks are joined to slots on the block index. The plan is built from word
counts; texts are read only to count words and, optionally, to fill the blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asc_nulls_last,
    bround,
    ceil,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sigsieve.config import require
from sigsieve.llm.expressions import let, evaluate_once, null_to_empty, integer_divide
from sigsieve.llm.tables import broadcast_if_small, assign_range_sections
from sigsieve.operators.joins import lookup_join
from sigsieve.operators.ordering import (
    ROWS_PER_SECTION,
    running_sum,
    with_running_aggregates,
)
from sigsieve.runtime import checkpoint_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_ROUNDS = 24
# A few rows explode into many slots, so tasks are sized by slot count rather than by input bytes.
_SLOTS_PER_TASK = 16_384
_DOCUMENTS_PER_SECTION = 256


@dataclass(frozen=True)
class Recipe:
    """Mix settings. A word budget of `volume` times the corpus size is divided among the sources by `weights`.

    Weights are either a mapping by source, with 0 for unlisted sources, or a sequence that is cycled over the sources
    in code point order, nulls last. Each source is capped at `max_epochs` times its size; any shortfall is
    redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        require(
            values and min(values) >= 0 and self.volume >= 0,
            "a mix needs weights and a volume, none negative",
        )
        require(
            min(self.max_epochs, self.block_words, self.shard_blocks) > 0,
            "epochs and sizes must be positive",
        )

    def weight(self, source: Column, source_no: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return lit(list(map(float, self.weights)))[source_no % len(self.weights)]
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        position = array_position(
            lit(list(named_weights)).cast("array<string>"), source
        )
        return when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            lit([0.0, *named_weights.values()])[position]
        )


class MixPlan(NamedTuple):
    """The sampling plan for a mix. `row_key` distinguishes rows that share a doc_id.

    `documents`: doc_id, row_key, source, size, copies (the number of identical input rows), source_size, target.
    `pieces`: shard, slot, at (the word offset in the slot's block), doc_id, row_key, epoch, first_word, n_words.
    """

    documents: DataFrame
    pieces: DataFrame


def permute_index(index: Column, size: Column, *keys: Column) -> Column:
    """Map `index` through the pseudorandom permutation of `range(size)` seeded by `keys`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which gives an exact permutation for any size.
    """

    def swap_or_not(key: Column, n: Column) -> Column:
        def apply_round(position: Column, round_no: Column) -> Column:
            partner = (
                shiftrightunsigned(xxhash64(key.bitwiseXOR(round_no)), 2) + n - position
            ) % n
            return when(
                xxhash64(greatest(position, partner), key.bitwiseXOR(round_no)) < 0,
                partner,
            ).otherwise(position)

        return aggregate(
            lit(list(range(_SHUFFLE_ROUNDS))).cast("array<bigint>"),
            index.cast("long"),
            apply_round,
        )

    return let(
        xxhash64(*keys),
        lambda key: let(size.cast("long"), lambda n: swap_or_not(key, n)),
    )


def plan_mix(docs: DataFrame, recipe: Recipe) -> MixPlan:
    """Plan the mix of `docs` (doc_id, source, text). Each source contributes its target, rounded to a whole word.

    A document's size is its number of words, delimited by ASCII whitespace; a null or empty text has size 0 and is
    never sampled. A null source or doc_id is treated like any other value. Rows equal in all three columns are
    deduplicated. Other columns are ignored, and an empty table produces an empty mix. The plan depends only on the
    rows and the recipe. The number of sources is unbounded, and the only cost of a long text is counting its words.
    """
    size = (
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = docs.select("doc_id", _row_key().alias("row_key"), "source", size)
    doc_sizes = checkpoint_dataframe(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    )
    sources, n_slots = _plan_sources(doc_sizes, recipe)
    documents = lookup_join(
        doc_sizes.withColumn("name", struct("source")),
        sources,
        ["name"],
        spread_by="row_key",
    )

    sampled = _pack_into_blocks(documents, recipe).join(
        _slots(sources, n_slots, recipe).hint("merge"), ["source_no", "block"]
    )
    n_words = least("n_words", col("block_words") - col("at")).alias("n_words")
    pieces = sampled.select(
        "shard", "slot", "at", "doc_id", "row_key", "epoch", "first_word", n_words
    )
    return MixPlan(
        documents.select(*doc_sizes.columns, "source_size", "target"),
        pieces.filter("n_words > 0"),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return, per document: doc_id, size, source_size, target, taken (sampled words, including repeats) and source."""
    sampled_counts = plan.pieces.groupBy("row_key").agg(F.sum("n_words").alias("taken"))
    report = plan.documents.join(sampled_counts.hint("merge"), "row_key", "left")
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix as (shard, slot, words). Only the last block of an epoch or of a source can be partial."""
    placement = struct("shard", "slot", "at", "first_word", "n_words")
    placements = plan.pieces.groupBy("row_key").agg(
        collect_list(placement).alias("places")
    )
    texts = (
        docs.select(_row_key().alias("row_key"), "text")
        .dropDuplicates(["row_key"])
        .join(placements, "row_key")
    )
    tokenized = texts.select(
        "places",
        evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("words"),
    )
    words = F.slice(
        "words", (col("first_word") + 1).cast("int"), col("n_words").cast("int")
    ).alias("words")
    pieces = tokenized.select("words", inline("places")).select(
        "shard", "slot", struct("at", words).alias("piece")
    )
    return pieces.groupBy("shard", "slot").agg(
        flatten(sort_array(collect_list("piece"))["words"]).alias("words")
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix from whole documents, emitting each with all its columns every time its first word is sampled.

    Duplicate rows of a document are reduced to one representative. Only those rows are shuffled for deduplication.
    """
    sampled_keys = checkpoint_dataframe(
        plan.pieces.filter("first_word = 0").select("row_key")
    )
    keyed = docs.select(struct("*").alias("row"), _row_key().alias("row_key"))
    duplicate_keys = plan.documents.filter("copies > 1").select("row_key")
    if n_duplicate_keys := duplicate_keys.count():
        duplicate_keys = broadcast_if_small(
            checkpoint_dataframe(duplicate_keys), 64 * n_duplicate_keys
        )
        deduped = keyed.join(duplicate_keys, "row_key", "left_semi").dropDuplicates(
            ["row_key"]
        )
        keyed = keyed.join(duplicate_keys, "row_key", "left_anti").unionByName(deduped)
    return keyed.join(
        broadcast_if_small(sampled_keys, 64 * sampled_keys.count()), "row_key"
    ).select("row.*")


def _row_key() -> Column:
    """Build a key from the doc_id and a content hash that distinguishes rows sharing that doc_id."""
    content_hash = xxhash64(
        col("source").isNull(), "source", col("text").isNull(), "text"
    )
    return concat_ws("/", "doc_id", conv(content_hash.cast("string"), 10, 36))


def _plan_sources(doc_sizes: DataFrame, recipe: Recipe) -> tuple[DataFrame, int]:
    """Return one row per source with its sampling quota, and the total number of slots."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    source_order = asc_nulls_last("source")
    size = col("source_size")
    block_size = recipe.block_words
    numbered = _add_global_running_sums(
        assign_range_sections(totals, source_order), source_order, source=lit(1)
    )
    weighted = numbered.withColumn(
        "weight", recipe.weight(col("source"), col("source_before"))
    )
    weighted = checkpoint_dataframe(
        weighted.withColumn("most", recipe.max_epochs * size)
    )

    def count_blocks(n_words: Column) -> Column:
        return integer_divide(n_words + block_size - 1, block_size)

    quota = col("quota")
    epoch_size = greatest(size, lit(1))
    planned = weighted.withColumn("target", _allocate_target_words(weighted, recipe))
    planned = planned.withColumn("quota", bround("target").cast("long"))
    planned = planned.withColumn(
        "n_draws",
        integer_divide(quota, epoch_size) * count_blocks(size)
        + count_blocks(quota % epoch_size),
    )
    n_sections = least(
        ceil(col("n_documents") / _DOCUMENTS_PER_SECTION), lit(16 * ROWS_PER_SECTION)
    )
    sources = _add_global_running_sums(
        planned, source_order, tickets=col("n_draws")
    ).select(
        struct("source").alias("name"),
        col("source_before").cast("int").alias("source_no"),
        col("tickets_before").alias("first_ticket"),
        n_sections.alias("sections"),
        *("source_size", "target", "quota", "n_draws"),
    )
    sources = checkpoint_dataframe(sources)
    return sources, sources.agg(F.sum("n_draws")).first()[0] or 0


def _allocate_target_words(sources: DataFrame, recipe: Recipe) -> Column:
    """Compute each source's target word count by water-filling, given its `weight` and its cap, `most`.

    Sources reach their caps in ascending order of cap per unit weight. Assuming that a prefix of them is capped gives
    a rate of words per unit weight for the rest. Any wrong prefix underestimates that rate, so the maximum is correct.
    """
    word_budget = recipe.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    breakpoints = sources.filter("weight > 0").groupBy(
        (col("most") / col("weight")).alias("runs_out_at")
    )
    breakpoints = assign_range_sections(
        breakpoints.agg(F.sum("most").alias("most"), F.sum("weight").alias("weight")),
        "runs_out_at",
    )
    breakpoints = _add_global_running_sums(
        breakpoints, col("runs_out_at"), words=col("most"), weight=col("weight")
    )
    words = word_budget - col("words_before")
    weight = greatest(col("weight_total") - col("weight_before"), "weight")
    _, remaining_words, remaining_weight = breakpoints.agg(
        F.max(struct(words / weight, words, weight))
    ).first()[0] or (0, 0, 1)
    return least(
        col("weight") * remaining_words / remaining_weight, col("most").cast("double")
    )


def _add_global_running_sums(
    df: DataFrame, order: Column, **terms: Column
) -> DataFrame:
    """Add running sums over the whole of `df`, which must have the `section` column from `assign_range_sections`."""
    sums = {name: running_sum(term) for name, term in terms.items()}
    return with_running_aggregates(
        df.withColumn("all", lit(0)), ["all"], [order], col("section"), sums
    )


def _pack_into_blocks(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Concatenate each source's documents in pseudorandom order and split them into pieces at block boundaries."""
    sort_key = shiftrightunsigned(xxhash64("row_key", lit(recipe.seed)), 32)
    non_empty = documents.filter("size > 0").select(
        "source_no", "doc_id", "row_key", "size", "sections", sort_key.alias("draw")
    )
    section = shiftright(col("draw") * col("sections"), 32)
    with_offsets = with_running_aggregates(
        non_empty,
        ["source_no"],
        ["draw", "row_key"],
        section,
        {"words": running_sum(col("size"))},
    )

    start = col("words_before")
    end = col("words_before") + col("size")
    block_size = recipe.block_words
    pieces = with_offsets.withColumn(
        "block",
        explode(
            sequence(
                integer_divide(start, block_size), integer_divide(end - 1, block_size)
            )
        ),
    )
    piece_start = greatest(start, col("block") * block_size)
    piece_end = least(end, (col("block") + 1) * block_size)
    piece_cols = {
        "at": piece_start % block_size,
        "first_word": piece_start - start,
        "n_words": piece_end - piece_start,
    }
    return pieces.withColumns(piece_cols).select(
        "source_no", "block", "doc_id", "row_key", *piece_cols
    )


def _choose_task_count(n_slots: int) -> int:
    return min(1 + n_slots // _SLOTS_PER_TASK, 100_000)


def _allocate_shard_slots(
    sources: DataFrame, n_slots: int, recipe: Recipe
) -> DataFrame:
    """Return the number of slots, `n`, allocated to each source in each shard.

    Each source gets one global index (`first_ticket + draw`) per block that it contributes, and a permutation maps
    these indices to slots. This amounts to a multinomial draw per shard conditioned on the source totals, which
    independent draws would not match exactly.
    """
    batches = explode(sequence(lit(0), col("n_draws") - 1, lit(_SLOTS_PER_TASK))).alias(
        "first"
    )
    batches = (
        sources.filter("n_draws > 0")
        .select("*", batches)
        .repartition(_choose_task_count(n_slots), "source_no", "first")
    )
    last_draw = least(col("first") + _SLOTS_PER_TASK, "n_draws") - 1
    draws = batches.select(
        "source_no", "first_ticket", explode(sequence("first", last_draw)).alias("draw")
    )
    slot = permute_index(
        col("first_ticket") + col("draw"), lit(max(n_slots, 1)), lit(recipe.seed)
    )
    assignments = draws.select(
        "source_no", integer_divide(slot, recipe.shard_blocks).alias("shard")
    )
    return assignments.groupBy("source_no", "shard").agg(count("*").alias("n"))


def _slots(sources: DataFrame, n_slots: int, recipe: Recipe) -> DataFrame:
    """Return, for each slot of each shard, the assigned block and the number of words to take from it."""
    counts = checkpoint_dataframe(_allocate_shard_slots(sources, n_slots, recipe))
    section = integer_divide(col("shard"), ROWS_PER_SECTION)
    counts = with_running_aggregates(
        counts, ["source_no"], ["shard"], section, {"n": running_sum(col("n"))}
    )
    draws = explode(sequence("n_before", col("n_before") + col("n") - 1)).alias("draw")
    draws = counts.repartition(_choose_task_count(n_slots), "shard").select(
        "shard", "source_no", draws
    )

    block_size = recipe.block_words
    seed = lit(recipe.seed)
    n_full_blocks = integer_divide(col("source_size"), block_size)
    n_blocks = integer_divide(col("source_size") + block_size - 1, block_size)
    epoch = integer_divide(col("draw"), n_blocks)
    epoch_pos = col("draw") % n_blocks
    # A source's partial block comes last in each epoch, so the words sampled before a draw follow from its index.
    block = when(
        epoch_pos < n_full_blocks,
        permute_index(epoch_pos, n_full_blocks, seed, col("source_no"), epoch),
    ).otherwise(epoch_pos)
    words_to_take = least(
        lit(block_size),
        col("quota") - epoch * col("source_size") - epoch_pos * block_size,
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "source_no", "draw"), "source_no", "draw"
    )
    slot_cols = {
        "slot": row_number().over(shard_window) - 1,
        "epoch": epoch,
        "block": block,
        "block_words": words_to_take,
    }
    draws = lookup_join(
        draws,
        sources.select("source_no", "source_size", "quota"),
        ["source_no"],
        spread_by="shard",
    )
    return draws.withColumns(slot_cols).select("shard", "source_no", *slot_cols)
