"""Compare the time-based and name-matching reports with plain Python reference implementations."""

import pytest

from grantloom.plans.awards import queries as awards
from grantloom.plans.budget import queries as budget
from grantloom.plans.subawards import queries as subawards
from tests.support import plain_reports as plain
from tests.support.compare import assert_same_rows

REFERENCE_REPORTS = {
    awards.obligation_running_balance: plain.running_balances,
    awards.deobligation_later_subawards: plain.subawards_after_deobligations,
    awards.subaward_funding_sources: plain.funding_sources,
    awards.obligation_audit_sample: plain.audit_sample,
    budget.budget_cycle_pivot: plain.funding_by_cycle,
    budget.partner_vendor_matches: plain.matching_vendors,
    subawards.subaward_officer_as_of: plain.officers_in_force,
    subawards.unfunded_subawards: plain.funding_flags,
}


@pytest.mark.parametrize("query", REFERENCE_REPORTS, ids=lambda query: query.__name__)
def test_query_matches_python_reference(spark, sample, query):
    assert_same_rows(query(spark, sample), REFERENCE_REPORTS[query](sample))


def test_audit_estimates_are_within_tolerance_of_exact_totals(spark, sample):
    lines = [line for line in plain.merged_lines(sample) if line["obligated_amount"]]
    lines_by_office = plain.group_by(lines, "managing_organization")
    rows = awards.obligation_audit_estimates(spark, sample).collect()
    exact_totals = [
        (name, len(group), plain.sum_amounts(group, "obligated_amount"))
        for name, group in lines_by_office.items()
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(*office, min(office[1], 100)) for office in exact_totals],
    )
    for row in rows:
        assert (row.standard_error == 0) == (row.line_count <= 100)
        assert row.estimated_total == pytest.approx(
            float(row.net_amount), abs=4 * row.standard_error + 0.01
        )
