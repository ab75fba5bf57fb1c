import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigsieve.config import ConfigError
from sigsieve.llm import jobs, repeated_passages, sql
from sigsieve.llm.arrays import lengths_to_offsets
from sigsieve.llm.fragments import MAX_FRAGMENT_WINDOWS, split_into_fragments
from sigsieve.llm.repeated_passages import PassageDedupRule, remove_repeated_passages
from sigsieve.llm.suffix_array import (
    SuffixArray,
    longest_previous_factors,
    previous_smaller,
)
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

STRINGS = st.lists(
    st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=5
)


def concat_with_offsets(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(string) for string in strings]
    )


def brute_force_deduplicate(texts, rule):
    """Yield (doc_id, removed spans, kept bytes) per document by indexing every occurrence of every window."""
    encoded = [(text or "").encode() for text in texts]
    occurrences_by_window = defaultdict(list)
    for doc_id, data in enumerate(encoded):
        for pos in range(len(data) - rule.min_bytes + 1):
            occurrences_by_window[data[pos : pos + rule.min_bytes]].append(
                (doc_id, pos)
            )
    removal_masks = [np.zeros(len(data), bool) for data in encoded]
    for occurrences in occurrences_by_window.values():
        for doc_id, pos in (
            occurrences[rule.keep_first :] if len(occurrences) > 1 else ()
        ):
            removal_masks[doc_id][pos : pos + rule.min_bytes] = True
    for doc_id, (data, is_removed) in enumerate(
        zip(encoded, removal_masks, strict=True)
    ):
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, list(itertools.batched(boundaries, 2)), np.frombuffer(
            data, np.uint8
        )[~is_removed].tobytes()


def assert_matches_brute_force(spark, texts, rule, **options):
    rows = sorted(
        remove_repeated_passages(
            documents(spark, enumerate(texts)), rule, **options
        ).collect()
    )
    assert [(row.doc_id, row.removed_spans, row.kept_bytes) for row in rows] == list(
        brute_force_deduplicate(texts, rule)
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.n_bytes == len((text or "").encode())
        assert row.text == (
            None if text is None else row.kept_bytes.decode(errors="ignore")
        )


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@given(st.integers(0, 40).flatmap(lambda n: st.permutations(range(n))))
def test_previous_smaller_returns_nearest_smaller_value(values):
    expected = [
        next((v for v in reversed(values[:pos]) if v < value), -1)
        for pos, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, int)).tolist() == expected


@settings(deadline=None)
@given(STRINGS, st.integers(1, 3))
def test_previous_factors_are_longest_and_respect_string_boundaries(strings, stride):
    suffixes = [string[pos:] for string in strings for pos in range(len(string))][
        ::stride
    ]
    lengths, sources = longest_previous_factors(
        *concat_with_offsets(strings), stride * np.arange(len(suffixes))
    )
    for i, (suffix, length, source) in enumerate(
        zip(suffixes, lengths, sources, strict=True)
    ):
        assert length == max(
            (len(os.path.commonprefix([suffix, other])) for other in suffixes[:i]),
            default=0,
        )
        assert source < i and suffixes[source][:length] == suffix[:length]


@settings(deadline=None)
@given(STRINGS, st.integers(1, 8))
def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor(
    strings, anchor_bytes
):
    anchors, positions = {}, []
    for row, start, n_windows, anchor, may_repeat in zip(
        *split_into_fragments(*concat_with_offsets(strings), 8, anchor_bytes),
        strict=True,
    ):
        windows = [
            strings[row][pos : pos + 8] for pos in range(start, start + n_windows)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(row, pos) for pos in range(start, start + n_windows)]
    assert positions == [
        (row, pos)
        for row, string in enumerate(strings)
        for pos in range(len(string) - 7)
    ]


def test_duplicate_texts_split_identically_and_constant_text_uses_max_size_fragments():
    text = generate_text(0, 20_000).encode()
    fragments = split_into_fragments(
        *concat_with_offsets([text, b"x" * 100_399, text]), 400, 134
    )
    assert (
        fragments.start[fragments.row == 0].tolist()
        == fragments.start[fragments.row == 2].tolist()
    )
    assert fragments.start[fragments.row == 1].tolist() == list(
        range(0, 100_000, MAX_FRAGMENT_WINDOWS)
    )


@pytest.mark.parametrize(("keep_first", "broadcast_bytes"), [(True, 10**9), (False, 0)])
def test_removal_matches_brute_force(spark, keep_first, broadcast_bytes):
    rng = random.Random(0)
    passages = [generate_text(i, 3 * i) + "é漢😀" * i for i in range(1, 9)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 23,
        "b" * 24,
        "c" * 25,
        "xyz" * 4_000,
        "é" + passages[3],
        "ĩ" + passages[3],
    ]
    texts += ["".join(rng.choices("01", [9, 1], k=200)) for _ in range(10)]
    # These two halves only form a duplicate if a match incorrectly crosses a document boundary.
    texts += [
        "the first half of it",
        "and the second half",
        "the first half of itand the second half",
    ]
    for i in range(150):
        parts = [
            rng.choice(passages)[rng.randrange(30) : rng.randrange(200)]
            for _ in range(rng.randrange(4))
        ]
        texts.append(generate_text(("own", i), rng.randrange(9)).join(parts))
    assert_matches_brute_force(
        spark,
        texts + texts[-20:],
        PassageDedupRule(24, keep_first),
        broadcast_bytes=broadcast_bytes,
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_passage_is_split_into_bounded_groups(spark, monkeypatch, keep_first):
    rule = PassageDedupRule(48, keep_first, 1_000)
    original_fresh_in_group = repeated_passages._fresh_in_group
    passage = generate_text(0, 20)

    def check_group_size(fragments, rule):
        assert len(fragments) * rule.min_bytes < 6 * rule.group_bytes
        return original_fresh_in_group(fragments, rule)

    monkeypatch.setattr(repeated_passages, "_fresh_in_group", check_group_size)
    texts = [
        f"{generate_text((i, 0), 8)}{passage if i % 4 else ''}{i}{generate_text((i, 1), 8)}"
        for i in range(600)
    ]
    assert_matches_brute_force(spark, texts + texts[:5] * 40, rule)


def test_very_long_texts(spark):
    long_text = generate_text(0, 60_000)
    assert_matches_brute_force(
        spark,
        [long_text + long_text[:1_000], f"{long_text[200_000:]}!{long_text[:9_000]}"],
        PassageDedupRule(),
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, keep_first):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    docs_df = documents(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (1, text_b),
            (None, text_c),
            (7, text_c),
            (None, None),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "removed_spans", "n_bytes", "kept_bytes", "text_key", "start", "fresh"
    )
    result_df = remove_repeated_passages(
        docs_df, PassageDedupRule(keep_first=keep_first)
    )
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    expected = [(1, text_a * keep_first)] * 2 + [
        (1, text_b),
        (None, ""),
        (7, text_c * keep_first),
        (None, None),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "text_key", "fresh"),
        [(*row, "clutter", "clutter") for row in expected],
    )


def test_empty_tables_and_invalid_rules(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ConfigError):
        PassageDedupRule(min_bytes=0)


def test_job_matches_reference_sql(spark, tiny):
    result_df = jobs.repeated_passage_removal(spark, tiny)
    assert_matches_sql(result_df, sql.REPEATED_PASSAGE_REMOVAL, tiny)
    assert not result_df.filter("n_removed BETWEEN 1 AND n_bytes - 1").isEmpty()
