"""Tests for the quality ledger's metrics, policies and rule ablations."""

from __future__ import annotations

import pytest
from tieout.llm import quality
from tieout.llm.queries import quality_verdicts
from tieout.llm.queries_sql import QUALITY_VERDICTS
from tieout.sources.tables import read_table

pytestmark = pytest.mark.concurrent


def test_ablations_match_toggling_each_rule(spark, larger_data_dir):
    ledger_df = quality.build_quality_ledger(
        read_table(spark, larger_data_dir, "documents")
    )
    rows = ledger_df.collect()
    ablations = quality.compute_ablations(ledger_df).collect()
    assert len(ablations) == len(quality.POLICIES) * len(quality.RULES)
    for ablation in ablations:
        policy = next(
            policy for policy in quality.POLICIES if policy.version == ablation.policy
        )
        toggled_policy = quality.Policy(
            "trial", tuple(set(policy.rules) ^ {ablation.rule})
        )
        baseline, toggled = (
            [row.n_words for row in rows if not row.failed_bits & p.mask]
            for p in (policy, toggled_policy)
        )
        assert (ablation.enforced, ablation.kept_docs, ablation.kept_words) == (
            ablation.rule in policy.rules,
            len(baseline),
            sum(baseline),
        )
        assert ablation.decided_docs == abs(len(baseline) - len(toggled))
        assert ablation.decided_words == abs(sum(baseline) - sum(toggled))


def test_standard_policy_agrees_with_labels(spark, larger_data_dir):
    verdicts_df = quality_verdicts(spark, larger_data_dir).join(
        read_table(spark, larger_data_dir, "labels"), "doc_id"
    )
    long_docs_df = verdicts_df.filter("n_words >= 50").selectExpr(
        "quality", "int(kept)"
    )
    pass_rates = dict(long_docs_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.Policy("v9", ("no_such_rule",))
