"""Tests for n-gram profiles, out-of-place distances and language identification on held-out texts."""

from collections import Counter

import pytest

from fleetcarbon.llm import language
from fleetcarbon.llm.language import (
    count_ngrams,
    fit_language_profiles,
    identify_language,
)
from fleetcarbon.operators.frames import local_frame
from tests.llm.corpus import BLANK_TEXTS, SYLLABLES, to_multiset, documents, prose

LABELLED_SCHEMA = {"text": "string", "lang": "string"}
EXAMPLES = [(prose(seed, 100, name), name) for name in SYLLABLES for seed in range(10)]


def reference_ngram_counts(text):
    words = [
        f" {word} "
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
    ]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    return Counter(
        int.from_bytes(ngram.encode("utf-16-be")) for ngram in ngrams if ngram != " "
    )


def reference_ngram_ranks(text, size):
    counts = reference_ngram_counts(text)
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


@pytest.mark.parametrize("letters_per_pass", [1, 7, 2**19])
@pytest.mark.parametrize(
    "text", ["", "42", "a", "It's ÉTÉ,  été; 12 жаки!", prose(1, 50)]
)
def test_ngram_counts_match_reference_for_any_chunk_size(
    monkeypatch, text, letters_per_pass
):
    monkeypatch.setattr(language, "LETTERS_PER_PASS", letters_per_pass)
    assert dict(zip(*count_ngrams(text))) == reference_ngram_counts(text)


def test_distances_match_out_of_place_measure(spark):
    size = 150
    text = f"{prose('mixed', 30)} {prose('mixed', 10, 'south')}"
    profiles = fit_language_profiles(
        local_frame(spark, EXAMPLES, LABELLED_SCHEMA), size
    )
    text_ranks = reference_ngram_ranks(text, size)
    for name, distance in zip(profiles.languages, profiles.distances(text)):
        lang_ranks = reference_ngram_ranks(
            " ".join(example for example, label in EXAMPLES if label == name), size
        )
        penalties = [
            abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else size
            for ngram, rank in text_ranks.items()
        ]
        assert distance == pytest.approx(sum(penalties) / len(penalties) / size)


def test_identifies_language_of_held_out_and_edge_case_texts(spark):
    profiles = fit_language_profiles(
        local_frame(
            spark, [*EXAMPLES, (None, "mute"), ("no label", None)], LABELLED_SCHEMA
        )
    )
    cases = [
        (prose(-size, size, name), name) for name in SYLLABLES for size in (1, 5, 300)
    ]
    cases += [(f"{prose(0, 2000)} {prose(0, 100_000, 'east')}", "east")]
    cases += [(text, "und") for text in [*BLANK_TEXTS, "12 + 3!"]]
    rows = [(doc_id, text) for text, _ in cases for doc_id in (None, 1, 1)]
    predictions = identify_language(documents(spark, rows), profiles).collect()
    assert to_multiset((row.text, row.lang_pred) for row in predictions) == to_multiset(
        cases * 3
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


@pytest.mark.parametrize(
    "examples, answer", [([("same", "b"), ("same", "a")], "a"), ([], "und")]
)
def test_handles_tied_profiles_and_empty_training_set(spark, examples, answer):
    profiles = fit_language_profiles(local_frame(spark, examples, LABELLED_SCHEMA))
    predictions = identify_language(documents(spark, [(1, "some")]), profiles)
    assert predictions.select("lang_pred", "score").first() == (answer, 0)
