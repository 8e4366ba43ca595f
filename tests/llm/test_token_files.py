"""Tests that token files round-trip token IDs in order and that corruption is detected."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetcarbon.llm import range_coder, tokenization
from fleetcarbon.llm.token_files import (
    TokenizedDocuments,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from fleetcarbon.llm.tokenization import TextEncoder, read_tokenizer
from tests.llm.corpus import BLANK_TEXTS, to_multiset, documents, prose

RNG = np.random.default_rng(0)
SEQUENCES = {
    "none": np.zeros(0, dtype=int),
    "one": np.array([49_407]),
    "constant": np.full(40_000, 7),
    "noise": RNG.integers(0, 49_408, 40_001),
    "skewed": RNG.zipf(1.3, 100_000) % 49_408,
}
FRAGMENTS = [
    "Word",
    "'s",
    "'",
    "`",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "e",
    "\u0301",
    "ΟΣ",
    "İ",
    "42",
    "!?",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", SEQUENCES)
def test_range_coder_round_trip(name):
    assert np.array_equal(
        range_coder.decode(range_coder.encode(SEQUENCES[name], 49_408)), SEQUENCES[name]
    )


@pytest.mark.parametrize(
    "ids, most_bits",
    [
        (RNG.integers(0, 16, 200_000), 4.6),
        (np.tile(RNG.permutation(1000), 200), 1.0),
        (
            np.tile(
                [
                    value
                    for high in range(15)
                    for low in range(15, 32)
                    for value in (high, low)
                ],
                400,
            ),
            1.0,
        ),
    ],
    ids=["frequencies", "previous id", "previous two ids"],
)
def test_range_coder_compresses_at_each_context_order(ids, most_bits):
    assert 8 * len(range_coder.encode(ids, 1000)) / len(ids) < most_bits


def test_checksum_detects_corruption_in_any_block_byte():
    block = pack_block(
        TokenizedDocuments(pa.array([5, None]), np.array([20, 10]), np.arange(30)), 100
    )
    assert unpack_block(block).doc_ids.to_pylist() == [5, None]
    # Simulate corruption by flipping one bit in each byte in turn.
    for offset in range(len(block)):
        with pytest.raises(ValueError, match="checksum"):
            unpack_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_small_word_cache(monkeypatch, name):
    monkeypatch.setattr(tokenization, "CACHE_BITS", 4)
    monkeypatch.setattr(tokenization, "MAX_CACHED_IDS", 200)
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        ids, token_counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(token_counts)[:-1])
        ] == expected

    assert_token_ids_match()


def test_round_trip_in_doc_id_order_with_edge_case_rows(spark, tmp_path):
    rows = [
        (seed * 37 % 101 - 50, prose(seed, seed * 3, "south")) for seed in range(100)
    ]
    rows += [
        *enumerate(BLANK_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (2**63 - 1, prose("long", 80_000)),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    output_dir = str(tmp_path / "tokens")
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert write_token_files(
        documents(spark, rows), output_dir, ids_per_block=4000
    ) == sum(len(ids) for _, ids in expected)

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
