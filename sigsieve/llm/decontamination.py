"""Detect benchmark passages in training texts with spaced seeds, using only native Spark expressions.

A seed is the hash of the words that a mask selects from a span of text; the positions that the mask skips may differ.
The mask set is lossless: wherever the allowed substitutions fall in a window, at least one mask avoids them all.
Joining both sides on the seed therefore finds every overlap, and each candidate is then verified on the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sigsieve.config import require
from sigsieve.llm.expressions import let, evaluate_once, null_to_empty, integer_divide
from sigsieve.llm.tables import BROADCAST_THRESHOLD_BYTES, broadcast_if_small
from sigsieve.operators.joins import lookup_join
from sigsieve.runtime import checkpoint_dataframe

# Maximum number of 64-bit cells (one per row) in the Bloom filter, regardless of the benchmark size.
BLOOM_FILTER_CELLS = 1 << 20
# Bit offsets into a seed, each giving the index of one bit to set in the seed's cell.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
# Thai and Lao, Myanmar, Khmer, the kana, and the Han ideographs with their extensions.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_WORD_PATTERN = (
    rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]"
)


@dataclass(frozen=True)
class OverlapRule:
    """A text overlaps an item if they share `window` consecutive words with at most `substitutions` mismatches.

    An item shorter than the window must occur in full, with the allowed substitutions scaled to its length and rounded
    down: by default, one for items of seven words or more. Very short items can match by chance; raise `min_words` to
    exclude them. Words are lowercased runs of letters and digits, except in scripts written without spaces, where each
    character counts as a word.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 1
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        require(
            0 <= self.substitutions < self.window,
            "a window needs more words than substitutions",
        )
        require(
            all(set(mask) <= {"0", "1"} and "1" in mask for mask in self.masks),
            "a mask is made of 1 and 0",
        )
        require(self.min_words >= 1, "an item needs at least one word")
        for mismatches in combinations(range(self.window), self.substitutions):
            require(
                self._is_seen(set(mismatches)),
                f"the masks miss a window with substitutions at {mismatches}",
            )

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return lossless masks for an item of this length. A short item always has a run of exactly matching words."""
        if n_words >= self.window:
            return self.masks
        return ("1" * (n_words // (self.substitutions * n_words // self.window + 1)),)

    def _is_seen(self, mismatches: set[int]) -> bool:
        return any(
            mismatches.isdisjoint(start + offset for offset in _mask_positions(mask))
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        )


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _tokenize_words(text: str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)


def _generate_seeds(
    df: DataFrame, keys: list[str], words: Column, masks: tuple[str, ...]
) -> DataFrame:
    """Return (*keys, at, mask, seed) for every mask and word position. The seed is null where the mask doesn't fit."""
    hashed = df.select(
        *keys,
        evaluate_once(transform(words, lambda word: xxhash64(word))).alias("hashes"),
    )
    exploded = hashed.select(*keys, "hashes", posexplode("hashes").alias("at", "hash"))
    exploded = exploded.withColumn("mask", explode(lit(list(range(len(masks))))))
    pos, hashes = col("at"), col("hashes")
    seed_exprs = [
        when(
            (col("mask") == mask_id) & (pos + len(mask) <= size(hashes)),
            xxhash64(
                lit(mask_id),
                *(hashes[pos + offset] for offset in _mask_positions(mask)),
            ),
        )
        for mask_id, mask in enumerate(masks)
    ]
    return exploded.select(*keys, "at", "mask", coalesce(*seed_exprs).alias("seed"))


def apply_bloom_filter(
    seeds: DataFrame, index: DataFrame, cells: int = BLOOM_FILTER_CELLS
) -> DataFrame:
    """Keep rows whose `seed` passes a blocked Bloom filter of the index: all matches, plus a few false positives."""

    def bit_mask(shift: int) -> Column:
        bit_index = (shiftrightunsigned("seed", shift) % 64).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    cell = pmod("seed", lit(cells))
    bits = reduce(lambda a, b: a.bitwiseOR(b), map(bit_mask, _BLOOM_FILTER_SHIFTS))
    bloom = index.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    might_contain = (cell == col("cell")) & (bits.bitwiseAND(bitwise_not("bits")) == 0)
    return seeds.join(broadcast(bloom), might_contain).drop(*bloom.columns)


def _count_matched_words(
    passage: Column, item: Column, item_offset: Column, overlap: OverlapRule
) -> Column:
    """Count the passage words that match the item from `item_offset` on, or return null if they are not an overlap."""

    def count_if_overlap(matches: Column) -> Column:
        min_matches = overlap.window - overlap.substitutions
        spans = transform(
            matches, lambda pos, i: get(matches, i + min_matches - 1) - pos + 1
        )
        in_window = (size(passage) >= overlap.window) & (
            array_min(spans) <= overlap.window
        )
        max_mismatches = integer_divide(
            overlap.substitutions * size(item), overlap.window
        )
        is_full_match = (size(passage) == size(item)) & (
            size(matches) >= size(item) - max_mismatches
        )
        return when(
            when(size(item) < overlap.window, is_full_match).otherwise(in_window),
            size(matches),
        )

    matches = transform(
        passage, lambda word, pos: when(word == get(item, pos + item_offset), pos)
    )
    return let(array_compact(matches), count_if_overlap)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapRule = OverlapRule(),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find all overlaps between documents (doc_id, text) and benchmark items (item_id, text).

    Returns (doc_id, item_id, shift, matched_words). `shift` is the word position in the document that aligns with the
    item's first word, and is negative if the document starts inside the item. If the benchmark's seeds fit in
    `broadcast_bytes`, the corpus is not shuffled at all. Otherwise only seeds that pass a fixed-size Bloom filter are
    shuffled, and the hot keys of frequently quoted items are salted.

    Null and empty texts never match, and rows with a null id are ignored. Duplicate rows on either side produce no
    extra overlaps. Other columns are ignored, and the result is empty if either table is. Each text is held in full by
    a single task, and the cost is linear in its length.
    """
    docs = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    items = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", _tokenize_words("text").alias("item")
    )
    items = items.withColumn("length", size("item"))
    items = checkpoint_dataframe(
        items.filter(col("length") >= overlap.min_words).distinct()
    )
    size_aggs = F.sum("length"), F.sum(octet_length(array_join("item", "")))
    n_words, n_bytes, lengths = items.agg(
        *size_aggs, collect_set(least("length", lit(overlap.window)))
    ).first()
    can_broadcast = (
        48 * len(overlap.masks) * (n_words or 0) + (n_bytes or 0) <= broadcast_bytes
    )

    def join_benchmark(
        df: DataFrame, benchmark_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(benchmark_df), join_keys)
        return lookup_join(
            checkpoint_dataframe(df),
            benchmark_df,
            join_keys,
            spread_by="doc_id",
            broadcast_rows=0,
        )

    # Seed the corpus only with masks that some item needs, and each item only with the masks for its length.
    masks = tuple(
        sorted(
            {
                mask
                for length in lengths or [overlap.window]
                for mask in overlap.masks_for(length)
            }
        )
    )
    length_mask_ids = [
        length * len(masks) + masks.index(mask)
        for length in lengths
        for mask in overlap.masks_for(length)
    ]
    index = _generate_seeds(
        items, ["item_id", "length"], col("item"), masks
    ).withColumnRenamed("at", "item_at")
    index = index.filter(
        (least("length", lit(overlap.window)) * len(masks) + col("mask")).isin(
            length_mask_ids
        )
    ).drop("mask")
    seeds = _generate_seeds(docs, ["doc_id"], _tokenize_words("text"), masks).drop(
        "mask"
    )
    hit = struct("item_id", "length", (col("at") - col("item_at")).alias("shift"))
    hits = join_benchmark(
        seeds if can_broadcast else apply_bloom_filter(seeds, index), index, ["seed"]
    )
    hits = checkpoint_dataframe(
        hits.groupBy("doc_id").agg(collect_set(hit).alias("hits"))
    )
    hit_bytes = hits.agg(F.sum(64 * size("hits"))).first()[0]

    # Tokenize each document once for all its hits, and carry only the words aligned with an item into the join.
    hit_docs = docs.join(broadcast_if_small(hits, hit_bytes, broadcast_bytes), "doc_id")
    item_offset = greatest(-col("shift"), lit(0))
    passage = F.slice(
        "words", col("shift") + item_offset + 1, col("length") - item_offset
    ).alias("passage")
    matched_words = evaluate_once(
        _count_matched_words(col("passage"), col("item"), item_offset, overlap)
    ).alias("matched_words")
    passages = (
        hit_docs.select(
            "doc_id", "hits", evaluate_once(_tokenize_words("text")).alias("words")
        )
        .select("doc_id", "words", inline("hits"))
        .select("doc_id", "item_id", "length", "shift", passage)
    )
    candidates = join_benchmark(passages, items, ["item_id", "length"]).select(
        "doc_id", "item_id", "shift", matched_words
    )
    return candidates.filter(col("matched_words").isNotNull()).distinct()


def summarise_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return doc_id, contaminated, n_items overlapped and the maximum matched_words (or 0) for each row of `docs`."""
    overlaps = find_benchmark_overlaps(docs, benchmark, overlap).groupBy("doc_id")
    overlaps = overlaps.agg(
        count_distinct("item_id").alias("n_items"),
        F.max("matched_words").alias("matched_words"),
    )
    metrics = [zeroifnull(name).alias(name) for name in ("n_items", "matched_words")]
    report = docs.select("doc_id").join(overlaps, "doc_id", "left")
    return report.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), *metrics
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of `docs` whose doc_id overlaps no benchmark item, preserving all columns."""
    contaminated_ids = checkpoint_dataframe(
        find_benchmark_overlaps(docs, benchmark, overlap)
        .select(col("doc_id").alias("id"))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_ids, 16 * contaminated_ids.count()),
        docs["doc_id"] == contaminated_ids["id"],
        "left_anti",
    )
