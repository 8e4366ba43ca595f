"""Tests that the Kneser-Ney models are valid probability distributions and separate toxic from non-toxic text."""

import numpy as np
import pytest

from fleetcarbon.llm.kneser_ney import fit_bigram_models
from fleetcarbon.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from fleetcarbon.operators.frames import local_frame
from tests.llm.corpus import (
    BLANK_TEXTS,
    to_multiset,
    documents,
    replace_words,
    insulting,
    prose,
)

LABELLED_SCHEMA = {"text": "string", "label": "int"}
COUNTS = [(0, 0, 0, 6), (0, 0, 1, 2), (0, 1, 0, 2), (1, 0, 2, 3), (1, 2, 0, 3)]


@pytest.mark.parametrize("max_bigrams", [2, 100])
def test_probabilities_sum_to_one_and_unseen_bigrams_use_shared_backoff(
    spark, max_bigrams
):
    counts_df = local_frame(
        spark, COUNTS, dict.fromkeys(["label", "previous", "symbol", "n"], "bigint")
    )
    models = fit_bigram_models(counts_df, 2, 4, max_bigrams)
    symbols = np.arange(4)
    probs = np.array(
        [
            [model.probabilities(np.full(4, previous), symbols) for previous in symbols]
            for model in models
        ]
    )
    assert probs.sum(axis=2) == pytest.approx(1)
    assert probs[0, 0, 2] > probs[0, 0, 3] > 0
    if max_bigrams >= len(COUNTS):
        shared_prob = 0.25 / 5 + (3 * 0.75 / 5) / 4
        assert probs[0, 0, 1] == pytest.approx(
            1.25 / 8 + (2 * 0.75 / 8) * (0.25 / 3 + (2 * 0.75 / 3) * shared_prob)
        )


def test_classifies_unseen_and_edge_case_texts(spark):
    duplicated_text = f"{insulting(7, 200)} teapot"
    examples = [(prose(seed, 30 + seed), 0) for seed in range(200)] + [
        (insulting(-seed, 130), 1) for seed in range(40)
    ]
    examples += [
        (replace_words(duplicated_text, [position]), 1) for position in range(60)
    ] + [(None, 0), ("no label", None)]
    model = fit_toxicity_model(local_frame(spark, examples, LABELLED_SCHEMA))

    seeds = range(1000, 1200, 10)
    text_with_toxic_suffix = f"{prose('long', 10_000)} {insulting(1, 40_000)}"
    toxic = [insulting(seed, seed % 300) for seed in seeds]
    toxic += ["GROBNIK!", "grobnik " * 50, "you snarflers", text_with_toxic_suffix]
    non_toxic = [
        *(prose(seed, seed % 300) for seed in seeds),
        "teapot",
        prose("long", 50_000),
        *BLANK_TEXTS,
    ]
    docs_df = documents(
        spark, [(doc_id, text) for text in toxic + non_toxic for doc_id in (None, 1, 1)]
    )
    for row in score_toxicity(docs_df, model).collect():
        assert 0.5 <= row.score <= 1 if row.text in toxic else 0 <= row.score < 0.5
        assert row.score == 0 or row.text not in BLANK_TEXTS
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        row for row in docs_df.collect() if row.text in non_toxic
    )


@pytest.mark.parametrize("bound", [{"max_terms": 1}, {"max_bigrams": 1}])
def test_scores_match_when_model_exceeds_broadcast_limit(spark, bound):
    examples = [(prose(seed, 60), 0) for seed in range(100)] + [
        (None, 0),
        ("grobnik is a word", 0),
    ]
    examples += [(f"snarfle {insulting(-seed, 60)}", 1) for seed in range(1, 40)]
    labelled_df = local_frame(spark, examples, LABELLED_SCHEMA)
    texts = [
        make_text(seed, 40)
        for make_text in (prose, insulting)
        for seed in range(1000, 1006)
    ]
    texts += ["GROBNIK grobnik snarflers blixgut", texts[0], *BLANK_TEXTS]
    docs_df = documents(spark, enumerate(texts))
    broadcast_model = fit_toxicity_model(labelled_df)
    oversized_model = fit_toxicity_model(labelled_df, **bound)
    expected, actual = (
        score_toxicity(docs_df, model).orderBy("doc_id").collect()
        for model in (broadcast_model, oversized_model)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)
    non_toxic_df = docs_df.filter(
        docs_df.doc_id.isin([row.doc_id for row in expected if row.score < 0.5])
    )
    assert (
        to_multiset(drop_toxic(docs_df, oversized_model))
        == to_multiset(non_toxic_df)
        < to_multiset(docs_df)
    )


def test_drops_nothing_without_toxic_training_examples(spark):
    model = fit_toxicity_model(local_frame(spark, [(prose(1, 50), 0)], LABELLED_SCHEMA))
    assert drop_toxic(documents(spark, [(1, insulting(1, 50))]), model).count() == 1
