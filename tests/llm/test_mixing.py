from __future__ import annotations

import numpy as np
import pytest

from deskmetrics.llm import mixing

TARGETS = {"en": 0.5, "de": 0.5}


def made_up_documents(spark):
    english = [(i, "the cat and the dog sat with this " * (1 + i % 5), "en") for i in range(80)]
    german = [(100 + i, "der hund und die katze sitzen zusammen " * (1 + i % 5), "de") for i in range(20)]
    odd = [(200, None, None), (201, "", "en"), (202, "the cat und der hund " * 3, None)]
    return spark.createDataFrame(english + german + odd, "doc_id long, text string, domain string")


def test_expected_totals_meet_the_targets(spark):
    docs = made_up_documents(spark)
    rows = mixing.mixing_rates(docs, docs, TARGETS).collect()
    shares = np.array([r["shares"] for r in rows])
    tokens = np.array([r["n_tokens"] for r in rows])
    rates = np.array([r["rate"] for r in rows])
    assert len(rows) == 103 and (rates >= 0).all()
    total = (rates * tokens) @ shares
    assert np.allclose(total / total.sum(), [0.5, 0.5], atol=0.005)
    named = {r["doc_id"]: r["shares"] for r in rows}
    assert np.mean([named[i][0] > 0.5 for i in range(80)]) > 0.95
    assert np.mean([named[100 + i][1] > 0.5 for i in range(20)]) > 0.95


def reached(spark, groups, least):
    scored = spark.createDataFrame(groups, "shares array<double>, n_tokens long")
    mix = mixing.find_mix(scored, [0.55, 0.15, 0.15, 0.15], least)
    shares, tokens = np.array([s for s, _ in groups]), np.array([n for _, n in groups])
    return (mix.rates(shares) * tokens) @ shares / tokens.sum()


def test_scarce_domains_reach_their_targets(spark):
    groups = [([1.0, 0.0, 0.0, 0.0], 7950), ([0.0, 1.0, 0.0, 0.0], 50), ([0.0, 0.0, 1.0, 0.0], 1000), ([0.0, 0.0, 0.0, 1.0], 1000)]
    for least in (0.0, 1.0):
        total = reached(spark, groups, least)
        assert np.allclose(total / total.sum(), [0.55, 0.15, 0.15, 0.15], atol=0.005)


def test_a_domain_with_only_traces_does_not_swell_the_mix(spark):
    groups = [([1.0, 0.0, 0.0, 0.0], 7000), ([0.99, 0.01, 0.0, 0.0], 10), ([0.0, 0.0, 1.0, 0.0], 1500), ([0.0, 0.0, 0.0, 1.0], 1500)]
    total = reached(spark, groups, 0.0)
    assert np.allclose(total, [0.647, 0.0, 0.176, 0.176], atol=0.005)


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_scarce_domains_told_apart_softly_reach_their_targets(spark, least):
    # 2 % and 0.5 % of the tokens, which the classifier gives 70 % to the right domain.
    groups = [
        ([0.97, 0.01, 0.01, 0.01], 7000),
        ([0.1, 0.7, 0.1, 0.1], 200),
        ([0.1, 0.1, 0.7, 0.1], 50),
        ([0.05, 0.0, 0.05, 0.9], 2750),
    ]
    total = reached(spark, groups, least)
    assert np.allclose(total / total.sum(), [0.55, 0.15, 0.15, 0.15], atol=0.0015)


def test_a_target_out_of_reach_is_reported(spark):
    docs = made_up_documents(spark)
    with pytest.warns(UserWarning, match="'fr' is out of reach: 0.0.% of the tokens instead of 20.00%"):
        rows = mixing.mixing_rates(docs, docs, {"en": 0.4, "de": 0.4, "fr": 0.2}).collect()
    total = sum(np.array(r["shares"]) * r["rate"] * r["n_tokens"] for r in rows)
    assert np.allclose(total / total.sum(), [0.5, 0.5, 0.0], atol=0.005)


def test_repeating_rows_keeps_every_document(spark):
    docs = made_up_documents(spark).withColumnRenamed("domain", "shares")
    labelled = docs.withColumnRenamed("shares", "domain")
    mixed = mixing.mix_documents(docs, labelled, TARGETS)
    rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    german = sum(len((r["text"] or "").split()) for r in rows if r["shares"] == "de")
    english = sum(len((r["text"] or "").split()) for r in rows if r["shares"] == "en")
    assert 0.6 < german / english < 1.6


def test_without_documents_or_labels(spark):
    docs = made_up_documents(spark)
    assert mixing.mixing_rates(docs.limit(0), docs, TARGETS).count() == 0
    assert mixing.mixing_rates(docs, docs.limit(0), TARGETS).count() == 103
