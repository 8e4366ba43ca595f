"""Tests that fitted sampling rates meet token targets in expectation, stay within bounds and determine the sample."""

from dataclasses import replace

import pytest

from fleetcarbon.llm.mixing import (
    MAX_DOMAINS,
    MixtureConfig,
    sample_mixture,
    fit_domain_classifier,
    fit_mixture,
    with_sampling_rates,
)
from fleetcarbon.llm.tables import LOW_QUALITY, DEFAULT_MIXTURE_CONFIG
from fleetcarbon.operators.frames import local_frame
from tests.llm.corpus import BLANK_TEXTS, SYLLABLES, to_multiset, documents, prose

LABELLED_SCHEMA = {"text": "string", "domain": "string"}
DOMAIN_SIZES = {"north": 150, "south": 40, "east": 20}
TEXTS = [
    prose(seed, 10 + seed % 70, domain)
    for domain, size in DOMAIN_SIZES.items()
    for seed in range(size)
]
MIXED_DOMAIN_TEXTS = [
    f"{prose(seed, 8, 'north')} {prose(seed, 8, 'south')}" for seed in range(20)
]
ROWS = [
    *enumerate([*TEXTS, *MIXED_DOMAIN_TEXTS, *BLANK_TEXTS, prose("long", 20_000)]),
    (0, TEXTS[0]),
    (None, TEXTS[1]),
]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (prose(-seed, 200, domain), domain)
        for domain in SYLLABLES
        for seed in range(1, 20)
    ]
    return fit_domain_classifier(
        local_frame(
            spark, [*rows, ("no domain", None), (None, "north")], LABELLED_SCHEMA
        )
    )


def test_expected_tokens_meet_targets_and_sample_follows_rates(spark, classifier):
    docs = documents(spark, ROWS)
    mixture = fit_mixture(
        docs,
        classifier,
        MixtureConfig(
            {"north": 0.5, "south": 0.3, "east": 0.2}, max_rate=4, budget=5000
        ),
    )
    rows = with_sampling_rates(docs, mixture).collect()
    expected = {
        name: sum(row.rate * row.n_tokens * row.posteriors[name] for row in rows)
        for name in DOMAIN_SIZES
    }
    assert expected == pytest.approx(
        {"north": 2500, "south": 1500, "east": 1000}, rel=0.005
    )
    assert expected == pytest.approx(mixture.expected)

    posteriors = {row.text: row.posteriors for row in rows}
    domains = [domain for domain, size in DOMAIN_SIZES.items() for _ in range(size)]
    assert [max(DOMAIN_SIZES, key=posteriors[text].get) for text in TEXTS] == domains
    assert (
        sum(0.1 < posteriors[text]["north"] < 0.9 for text in MIXED_DOMAIN_TEXTS)
        > len(MIXED_DOMAIN_TEXTS) / 2
    )
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row.n_tokens == len((row.text or "").split())
        assert 0 <= row.rate <= (4 if row.n_tokens else 0)
        assert abs(row.n_draws - row.rate) < 1
    expected_sample = documents(
        spark, [(row.doc_id, row.text) for row in rows for _ in range(row.n_draws)]
    )
    assert to_multiset(sample_mixture(docs.repartition(5), mixture)) == to_multiset(
        expected_sample
    )


def test_infeasible_target_is_approximated_within_rate_bounds(spark, classifier):
    mixture = fit_mixture(
        documents(spark, ROWS),
        classifier,
        MixtureConfig({"north": 0.2, "east": 0.8}, budget=5000),
    )
    assert mixture.rates.filter("rate NOT BETWEEN 0 AND 1").isEmpty()
    assert (
        0.95 * mixture.available["east"]
        < mixture.expected["east"]
        <= mixture.available["east"]
        < 4000
    )


def test_shares_are_defaulted_scaled_and_validated():
    config = MixtureConfig({"junk": 0.1, "absent": 0.5})
    available = {"large": 900, "small": 100, "junk": 500, "absent": 0}
    assert config.targets(available) == pytest.approx(
        {"large": 810, "small": 90, "junk": 150, "absent": 0}
    )
    targets = replace(config, budget=400).targets(available)
    assert targets == pytest.approx(
        {"large": 270, "small": 90, "junk": 40, "absent": 0}
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"junk": -1})


def test_token_shortfall_is_redistributed_to_other_domains():
    targets = MixtureConfig({"a": 0.3, "b": 0.2, "rare": 0.5}, budget=1000).targets(
        {"a": 5000, "b": 5000, "rare": 10}
    )
    assert targets == pytest.approx({"a": 594, "b": 396, "rare": 10})


@pytest.mark.parametrize(
    ("ceilings", "junk", "wanted"),
    [
        ({"junk": 0.02}, 1, 0.9),
        ({"junk": 0.02}, 5000, 18),
        ({"junk": 0}, 1, 0),
        ({"junk": 0.5, "good": 1}, 5000, 882),
    ],
)
def test_ceiling_caps_only_its_own_domain(ceilings, junk, wanted):
    targets = MixtureConfig(ceilings=ceilings).targets({"good": 980, "junk": junk})
    assert targets == pytest.approx({"good": 882, "junk": wanted})


@pytest.mark.parametrize(("n_rare", "n_poor"), [(0, 0), (1, 0), (1, 100)])
def test_retains_clean_texts_when_language_is_rare_or_low_quality_text_is_absent(
    spark, n_rare, n_poor
):
    # The synthetic "east" language represents low-quality text.
    domains = {"north": "north", "south": "south", "east": LOW_QUALITY}
    labelled = [
        (prose(-seed, 200, language), domains[language])
        for language in domains
        for seed in range(1, 20)
    ]
    sizes = {"north": 300, "south": n_rare, "east": n_poor}
    docs = documents(
        spark,
        enumerate(
            prose(seed, 100, name)
            for name, size in sizes.items()
            for seed in range(size)
        ),
    )
    mixture = fit_mixture(
        docs,
        fit_domain_classifier(local_frame(spark, labelled, LABELLED_SCHEMA)),
        DEFAULT_MIXTURE_CONFIG,
    )
    clean_rows = (
        with_sampling_rates(docs, mixture).filter(f"doc_id < {300 + n_rare}").collect()
    )
    assert [row.rate for row in clean_rows] == pytest.approx(
        [0.9] * (300 + n_rare), abs=0.001
    )
    assert mixture.expected[LOW_QUALITY] / sum(
        mixture.expected.values()
    ) == pytest.approx(n_poor and 0.02, abs=1e-4)


def test_classifier_uses_single_domain_without_labels_and_rejects_too_many_domains(
    spark,
):
    mixture = fit_mixture(
        documents(spark, ROWS[:3]),
        fit_domain_classifier(local_frame(spark, [], LABELLED_SCHEMA)),
        MixtureConfig(),
    )
    assert [row.rate for row in mixture.rates.collect()] == [0.9] * 3
    with pytest.raises(ValueError, match="At most"):
        fit_domain_classifier(
            spark.range(MAX_DOMAINS + 1).selectExpr("'text' AS text", "id AS domain")
        )
