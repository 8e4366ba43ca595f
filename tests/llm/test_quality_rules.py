"""Tests for quality metrics, and for the policies and ablations computed from the rule failure bitmask."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetcarbon.llm import quality_rules as rules
from tests.llm import plain
from tests.llm.corpus import BLANK_TEXTS, to_multiset, documents, prose

WORDS = prose("good", 50).split()
LINES = [prose(seed, 3) for seed in range(10)]
EXPECTED_FAILURES = {
    " ".join(WORDS): [],
    " ".join(WORDS[:10]): [],
    " ".join(WORDS[:45] + WORDS[:5]): [],
    prose("long", 100_000, "east"): [],
    " ".join(WORDS[:9]): ["too_few_words"],
    " ".join(WORDS[:44] + WORDS[:5]): ["repeated_phrases"],
    "## ".join(WORDS): ["many_symbols"],
    " 1 ".join(WORDS): ["few_letter_words", "one_dominant_word"],
    " ".join(WORDS).upper(): ["shouting"],
    "\nagain\n".join(LINES): ["repeated_lines"],
    "".join(f"- {line}...\n" for line in LINES).replace("- ", "•"): [
        "mostly_bullets",
        "many_ellipses",
    ],
    **dict.fromkeys(BLANK_TEXTS, ["too_few_words"]),
}
FRAGMENTS = [
    "a",
    "b ",
    "a ",
    "é ",
    "😀",
    "<&",
    " ",
    "\n",
    "\r\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
ROWS = [*enumerate(EXPECTED_FAILURES), (None, None), (None, None)]


@pytest.fixture(scope="module")
def ledger(spark):
    return rules.write_quality_metrics(documents(spark, ROWS))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=80))
def test_metrics_match_reference(fragments):
    for text in ("".join(fragments), "".join(fragments + fragments[:15])):
        assert rules.measure(text)[:5] == plain.compute_quality_metrics(text)


def test_apply_policy_adds_failure_reasons_and_kept_flag(ledger):
    actual = rules.apply_policy(ledger).select("doc_id", "reasons", "kept")
    assert to_multiset(actual) == to_multiset(
        (
            doc_id,
            EXPECTED_FAILURES[text],
            EXPECTED_FAILURES[text] in ([], ["repeated_lines"]),
        )
        for doc_id, text in ROWS
    )


def test_ablation_matches_reapplying_policy_without_rule(ledger):
    def count_kept(policy):
        return rules.apply_policy(ledger, policy).filter("kept").count()

    policy = rules.STANDARD_POLICY
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(ledger).collect()
    }
    assert ablations.keys() == rules.RULES.keys()
    for name in ("too_few_words", "repeated_lines", "many_ellipses"):
        ablated = replace(
            policy,
            fatal=tuple({*policy.fatal} - {name}),
            warning=tuple({*policy.warning} - {name}),
        )
        assert ablations[name].n_regained == count_kept(ablated) - count_kept(policy)
        assert ablations[name].n_failed == sum(
            name in EXPECTED_FAILURES[text] for _, text in ROWS
        )
    assert ablations["many_ellipses"].always_with == rules.RULE_BITS["mostly_bullets"]


def test_strict_policy_keeps_subset_of_standard_policy_documents(ledger):
    changes = rules.compare_policies(ledger, rules.STANDARD_POLICY, rules.STRICT_POLICY)
    assert to_multiset(changes.drop("n_words")) == to_multiset(
        [(True, True, 4), (True, False, 1), (False, False, 11)]
    )
