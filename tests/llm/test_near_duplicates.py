"""Tests that MinHash groups match an all-pairs comparison, regardless of bucket tile size."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetcarbon.llm import near_duplicates
from fleetcarbon.llm.components import connected_components
from fleetcarbon.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetcarbon.llm.scratch import working_tables
from fleetcarbon.llm.words import shingle_sets
from fleetcarbon.operators.frames import local_frame
from tests.llm import plain
from tests.llm.corpus import BLANK_TEXTS, to_multiset, documents, replace_words, prose

BASE = prose("base", 104)
LONG = prose("long", 60_000)
EDGE_CASE_ROWS = [
    *enumerate(BLANK_TEXTS * 2),
    *[
        (10, BASE),
        (10, BASE),
        (10, BASE.upper()),
        (None, BASE),
        (None, prose("unnamed", 30)),
    ],
    # Exactly at the similarity threshold, and one shingle below it.
    *[(11, " ".join(BASE.split()[:79])), (12, " ".join(BASE.split()[26:]))],
    *[
        (20, "Few words"),
        (21, "few\tWORDS\n"),
        (22, "few words more"),
        (23, "É b"),
        (24, "é b"),
        (25, "few words"),
    ],
    *[
        (-(2**63), LONG),
        (2**63 - 1, replace_words(LONG, range(0, 60_000, 100))),
        (30, LONG[: len(LONG) // 2]),
    ],
]


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a " * 9,
        "a\0 a a\0\0 a b c",
        "x" * 17 + " " + "x" * 16,
    ]
    assert list(map(len, shingle_sets(pa.array(texts), 5))) == [
        len(plain.shingles_of(text)) for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    settings, errors = MinHashSettings(bits=bits), []
    for seed in range(200):
        text = prose(seed, 200)
        pair = [
            text,
            replace_words(text, random.Random(seed).sample(range(200), seed // 2)),
        ]
        signatures = (
            near_duplicates.sketch(pa.array(pair), settings)
            .field("signature")
            .to_pylist()
        )
        assert len(signatures[0]) * 8 == bits * settings.permutations
        unpacked, (left, right) = near_duplicates.unpack_signatures(
            signatures, settings
        ), map(plain.shingles_of, pair)
        estimate = near_duplicates.estimate_similarity(
            unpacked[0], unpacked[1:], settings
        )[0]
        errors.append(estimate - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.07


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(), MinHashSettings(tile_signatures=8, tile_shingles=2000)],
)
def test_groups_match_all_pairs_reference(spark, settings):
    rng = random.Random(1)
    base_text = prose("family", 300)
    chain_words = prose("chain", 400).split()
    texts = [
        replace_words(base_text, rng.sample(range(300), rng.randrange(14)))
        for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 10)]
    texts += [f"{prose('passage', 60)} {prose(seed, 15)}" for seed in range(30)]
    rows = [*EDGE_CASE_ROWS, *zip(rng.sample(range(100, 1000), len(texts)), texts)]
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows), settings)
    ) == to_multiset(plain.find_near_duplicates(rows))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert to_multiset(deduped) <= to_multiset(docs)
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        zip([*range(6), 10, None, 12, 20, 22, 23, 24, 25, -(2**63), 30])
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(90), 90)
    edges = [*zip(nodes[:19], nodes[1:20]), *((nodes[20], dst) for dst in nodes[20:80])]
    with working_tables(spark) as store:
        actual = connected_components(
            local_frame(spark, edges, {"node": "bigint", "label": "bigint"}), store
        ).collect()
    assert dict(actual) == {
        node: label
        for node, label in enumerate(plain.lowest_reachable(90, edges))
        if node != label
    }
