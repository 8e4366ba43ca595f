"""Tests for suffix array ordering and byte-exact substring deduplication."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fleetcarbon.llm.anchors import AnchorSelector
from fleetcarbon.llm.repeats import remove_repeats
from fleetcarbon.llm.scratch import working_tables
from fleetcarbon.llm.suffix_array import compute_suffix_ranks
from fleetcarbon.operators.frames import local_frame
from tests.llm import plain
from tests.llm.corpus import BLANK_TEXTS, to_multiset, documents, prose


def assert_removal_matches_reference(spark, rows, min_length, **options):
    cleaned = remove_repeats(documents(spark, rows), min_length, **options).collect()
    actual = [
        (
            row.doc_id,
            row.spans,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in cleaned
    ]
    expected = plain.remove_repeated_spans([text for _, text in rows], min_length)
    assert to_multiset(actual) == to_multiset(
        (doc_id, "extra", *result) for (doc_id, _), result in zip(rows, expected)
    )
    assert all(
        row.kept_text.replace("�", "") == row.kept_bytes.decode(errors="ignore")
        for row in cleaned
    )


def test_suffix_ranks_match_sorted_suffixes(spark):
    rng, depth = random.Random(4), 40
    sequences = [
        rng.choices(range(rng.randint(1, 3)), k=size)
        for size in [*range(1, 30), 100, 101, 102]
    ]
    sequences_df = local_frame(
        spark,
        list(enumerate(sequences)),
        {"sequence": "bigint", "symbols": "array<bigint>"},
    )
    with working_tables(spark) as materialize:
        ranks = compute_suffix_ranks(
            materialize(sequences_df), depth, materialize
        ).collect()
    prefixes = sorted(
        symbols[start : start + depth]
        for symbols in sequences
        for start in range(len(symbols))
    )
    assert len({row[:2] for row in ranks}) == len(ranks) == len(prefixes)
    for sequence_id, position, rank in ranks:
        prefix = sequences[sequence_id][position : position + depth]
        assert bisect_left(prefixes, prefix) <= rank < bisect_right(prefixes, prefix)


@given(st.text("ab\0", min_size=24, max_size=300))
def test_symbol_determines_distance_to_next_anchor(text):
    selector = AnchorSelector(24)
    data = text.encode() * 2
    distance_by_symbol = {}
    anchors = selector.locate(data)[0].tolist()
    assert anchors[-1] + selector.symbol_bytes >= len(data)
    for anchor, distance in zip(anchors, np.diff(anchors)):
        assert (
            distance_by_symbol.setdefault(
                data[anchor : anchor + selector.symbol_bytes], distance
            )
            == distance
        )


def test_removes_repeats_at_length_threshold_and_in_edge_case_rows(spark):
    long_text = prose("long", 25_000)
    duplicate_text = prose("twice", 90)
    split_text = prose("crossing", 60)
    texts = [
        *BLANK_TEXTS,
        "a" * 200,
        "b" * 201,
        "\0" * 300,
        "so " * 900,
        long_text,
        long_text[70_000:90_000],
        "short",
        "short",
    ]
    for size in (199, 200, 201, 305):
        texts += [
            f"{prose(marker, 40)}{marker}{prose(size, 90)[:size]}{marker}"
            for marker in (f"<{size}<", f">{size}>")
        ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:300],
        duplicate_text[100:330],
    ]
    texts += [f"{letter}{prose('cut', 50, 'east')}{letter}" for letter in "éè©"]
    assert_removal_matches_reference(
        spark,
        [
            *enumerate(texts),
            (None, duplicate_text),
            (None, duplicate_text),
            (0, prose(0, 80)),
        ],
        200,
    )


def test_removes_repeats_when_skewed_symbols_are_split_into_ranges(spark):
    rng = random.Random(5)
    blocks = ["".join(rng.choices("ab\0", k=rng.randint(1, 22))) for _ in range(7)]
    texts = [
        "".join(rng.choices([*blocks, *"cdefghijklmn"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), 24, suffixes_per_range=5
    )
