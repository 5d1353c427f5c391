"""Tests for reports on small inputs against hand-computed expected results."""

from datetime import date

import duckdb
import pytest

from grantloom.functions import queries as functions
from grantloom.functions.convert import to_integer
from grantloom.functions.sql import CLEAN_IM_NUMBER
from grantloom.models.classifier import TextClassifier
from grantloom.plans.awards import queries as awards
from grantloom.plans.budget import queries as budget
from grantloom.plans.budget.matrix import IMPLEMENTING_RECORD_TYPE
from grantloom.plans.operating_plan import queries as plan
from grantloom.plans.operating_plan.status import MARKED_TBD
from grantloom.plans.portfolio import queries as portfolio
from grantloom.plans.subawards import queries as subawards
from grantloom.plans.subawards.jobs import LOG_ORDER
from grantloom.plans.travel import queries as travel
from tests.support.build import make_df, write_inputs
from tests.support.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_inputs(tmp_path, **tables))


def make_budget_line(mechanism, partner, amount, cycle="2022 COP", unit="North"):
    dimensions = {
        "planning_cycle": cycle,
        "operating_unit": unit,
        "record_type": IMPLEMENTING_RECORD_TYPE,
    }
    return {
        **dimensions,
        "mechanism_id": mechanism,
        "partner_name": partner,
        "total_planned_funding": amount,
    }


def make_plan_line(im_number, amount, version="current", **overrides):
    return {
        "plan_version": version,
        "operating_unit": "North",
        "im_number": im_number,
        "amount": amount,
        **overrides,
    }


def obligation(award, amount, extract="HL", **overrides):
    return {
        "source_extract": extract,
        "document_number": award,
        "obligated_amount": amount,
        **overrides,
    }


def subaward(award, number, amount, action_date=date(2023, 1, 5), **overrides):
    key = {
        "document_number": award,
        "subaward_number": number,
        "managing_organization": "GH/ID",
    }
    return {
        **key,
        "subaward_amount": amount,
        "subaward_action_date": action_date,
        **overrides,
    }


def assert_sorted(rows, sort_cols):
    rows = rows.collect()
    assert rows and rows == sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in sort_cols]
    )


def test_mechanisms_are_sorted_by_unit_cycle_and_mechanism(spark, sample):
    assert_sorted(
        budget.budget_mechanisms(spark, sample),
        ["operating_unit", "planning_cycle", "mechanism_id"],
    )


def test_new_awards_are_sorted_in_log_order(spark, sample):
    assert_sorted(subawards.new_awards(spark, sample), LOG_ORDER)


def test_integer_parsing_truncates_without_float_rounding(spark):
    cases = {
        "12.99999999999999999": 12,
        "-2147483647.9999999": -2147483647,
        "2147483648": None,
        f"0.{'0' * 400}123e402": 12,
        f"{'0' * 50}7.": 7,
        "1299999999999999999999e-20": 12,
        "-.9": 0,
        f"0e{'9' * 400}": 0,
        f"1e{'9' * 400}": None,
        f"1e-{'9' * 400}": 0,
        ".": None,
    }
    df = make_df(spark, {"text": "string"}, [(text,) for text in cases])
    assert_same_rows(df.select("text", to_integer("text")), cases.items())
    sql = f"SELECT im_number, {CLEAN_IM_NUMBER} FROM unnest(?) c(im_number)"
    assert_same_rows(duckdb.execute(sql, [list(cases)]).fetchall(), cases.items())


def test_null_status_is_not_classified(run):
    history = [
        {"status_all_hp": status} for status in (None, "Local", "TBD", "Other TBD")
    ]
    result = run(
        functions.case_rules,
        status_history=[*history, {"staffing_or_operations": "Yes"}],
    )
    assert_same_rows(result, enumerate([None, "settled", "open", None, "staffing"], 1))


def test_short_names_strip_all_punctuation_and_only_trailing_suffix(run):
    names = {
        "O'Neil & Co., Ltd.": "ONeil  Co",
        "Ana Ltda": "Ana Ltda",
        "Ana Ltd North": "Ana Ltd North",
    }
    assert_same_rows(
        run(
            functions.regex_replace_all,
            subawards=[{"subawardee_name": n} for n in names],
        ),
        names.items(),
    )


def test_classifier_hash_width_is_configurable(spark):
    training_df = spark.sql(
        "VALUES ('a', 'x', 1D), ('b', 'y', 1D) AS examples(text, label, weight)"
    )
    assert (
        TextClassifier.train(training_df, hash_width=32).model.stages[2].numFeatures
        == 32
    )


def test_funding_rollup(run):
    lines = [
        make_budget_line(1, "TBD", 10),
        make_budget_line(1, "Ana", None),
        make_budget_line(2, "Ana", 5, unit="South"),
    ]
    tabs = [
        {"tab": "units", "operating_unit": "North", "ou_type": ou_type}
        for ou_type in ("Bilateral", "Repeated")
    ]
    assert_same_rows(
        run(budget.budget_funding_rollup, budget_lines=lines, reference_tabs=tabs),
        [
            (3, "2022 COP", "Bilateral", "North", 10, 10, 1, 1),
            (3, "2022 COP", None, "South", 5, 0, 0, 1),
            (2, "2022 COP", "Bilateral", None, 10, 10, 1, 1),
            (2, "2022 COP", None, None, 5, 0, 0, 1),
            (1, "2022 COP", None, None, 15, 10, 1, 2),
            (0, None, None, None, 15, 10, 1, 2),
        ],
    )


def test_local_partner_share(run):
    lines = [
        make_budget_line(1, "Ana", 25),
        make_budget_line(2, "TBD", 15),
        make_budget_line(3, "Disputed", 60),
    ]
    labels = [(1, "Ana", "Local")] * 2 + [
        (2, "TBD", "TBD Local"),
        (3, "Disputed", "Local"),
        (3, "Disputed", "TBD"),
    ]
    partner_types = [
        ("North", "2022 COP", mechanism, None, partner, label)
        for mechanism, partner, label in labels
    ]
    shares = run(
        budget.local_partner_share, budget_lines=lines, partner_types=partner_types
    )
    assert_same_rows(shares, [("2022 COP", "North", 100, 25, 15, 60, 0.25)])


def test_plan_variance(run):
    lines = [
        make_plan_line("1", 5),
        make_plan_line(" 1.9", 5),
        make_plan_line("1", 12, "approved"),
        make_plan_line("2", None),
    ]
    variance = run(
        plan.plan_variance, plan_lines=[*lines, make_plan_line("3", 4, "approved")]
    )
    expected = [
        (1, 10, 12, -2, "decreased"),
        (2, 0, 0, 0, "added"),
        (3, 0, 4, -4, "dropped"),
    ]
    assert_same_rows(variance, [("North", None, None, *row) for row in expected])


def test_stale_tbd_marks(run):
    mechanism_awards = [
        ("1", "A1"),
        ("1", "A1"),
        ("1", "TBD"),
        ("1", "A2"),
        ("2", "A1"),
    ]
    result = run(
        plan.plan_stale_tbd_marks,
        plan_lines=[
            make_plan_line(im_number, 10, award_number=award)
            for im_number, award in mechanism_awards
        ],
        tbd_survey=[{"im_number": 1, "status_april_2023": "TBD"}] * 2,
        award_register=[("A1", "Vendor", None), ("TBD", "Nobody", None)],
    )
    assert_same_rows(result, [("North", 1, "A1", "Vendor", 1, 2, 20)])


def test_tbd_followup_counts_response_only_under_its_resulting_flag(run):
    lines = [
        make_plan_line("1", 10, award_number="TBD"),
        make_plan_line(None, 5, award_number="TBD"),
        make_plan_line("1", 7),
    ]
    responses = [
        (1, None, "TBD", None, "N/A", None),
        (1, None, "Local", "AB", "Training", None),
    ]
    followup = run(plan.plan_tbd_followup, plan_lines=lines, tbd_survey=responses * 2)
    assert_same_rows(
        followup,
        [("North", "TBD", 2, 1, 1, 1, 2, 15), ("North", MARKED_TBD, 1, 1, 0, 0, 1, 7)],
    )


def test_tracker_changes(run):
    old = [
        make_plan_line("1", 10, award_number="TBD"),
        make_plan_line("2", 1),
        make_plan_line("3", 3),
    ]
    new = [
        make_plan_line("01", 6, award_number="B"),
        make_plan_line("1", 6, award_number="A"),
        make_plan_line("2", 99),
    ]
    changes = run(
        plan.plan_tracker_changes,
        plan_lines=old,
        plan_lines_later=new,
        tbd_survey=[{"im_number": 1}] * 2,
    )
    actual = changes.select(
        "im_number", "change_type", "new_awards", "old_amount", "new_amount"
    )
    assert_same_rows(
        actual, [(1, "gained_award", "A; B", 10, 12), (3, "removed", None, 3, None)]
    )


def test_pass_through(run):
    obligations = [obligation("A", 40), obligation("A", 40, "GH"), obligation("B", 5)]
    actions = [
        subaward("A", "1", 90),
        subaward("A", "1", 30, date(2023, 2, 1)),
        subaward("A", "2", 20),
    ]
    result = run(
        subawards.subaward_pass_through,
        obligations=obligations,
        subawards=[*actions, subaward("C", "1", 1)],
    )
    assert_same_rows(
        result,
        [
            ("A", 40, 50, 2, 1.25, True),
            ("B", 5, 0, 0, 0.0, False),
            ("C", 0, 1, 1, None, True),
        ],
    )


def test_subaward_local_share(run):
    def make_action(number, amount, home_country):
        return subaward(
            "A",
            number,
            amount,
            subawardee_country_name=home_country,
            subaward_pop_country_name="North",
        )

    actions = [
        make_action("1", 10, "North"),
        make_action("2", 25, "South"),
        make_action("3", 5, None),
    ]
    baseline = [{"contract_piid": "A", "aor_office": "TB"}]
    shares = run(
        subawards.subaward_local_share, subawards=actions, subaward_baseline=baseline
    )
    assert_same_rows(shares, [("TB", 2023, 3, 40, 10, 5, 0.25)])


def test_office_attribution(run):
    assignments = [("A", "1", "TB"), ("B", "2", "TB"), ("B", "2", "PMI")]
    baseline = [
        {"contract_piid": award, "subaward_number": n, "aor_office": office}
        for award, n, office in assignments
    ]
    actions = [subaward(award, number, 1) for award, number in ("A9", "B2", "B8", "C1")]
    actions.append(subaward("B", "7", 1, multiple_gh_offices=True))
    offices = run(
        subawards.subaward_office_attribution,
        subawards=actions,
        subaward_baseline=baseline,
    )
    assert_same_rows(
        offices.selectExpr("document_number || subaward_number", "office", "basis"),
        [("A9", "TB", "inherited"), ("B2", "PMI", "reviewed"), ("B8", None, "missed")]
        + [("B7", None, "queued"), ("C1", None, "queued")],
    )


def test_top_vendors(run):
    area = {"program_area": "1", "program_area_name": "Care", "original_fy": 2022}
    lines = [obligation(f"A{n}", n, vendor_name=f"V{n}", **area) for n in range(1, 12)]
    lines += [
        {**lines[-1], "source_extract": "GH"},
        obligation("B", 9, vendor_name="V2", **area),
    ]
    tabs = [
        {"tab": "areas", "spsd_area": "1 Care", "spsd_area_entity": entity}
        for entity in ("TB", "Repeated")
    ]
    expected = [
        ("V11", 11, 1),
        ("V2", 11, 2),
        *((f"V{n}", n, 1) for n in range(10, 2, -1)),
    ]
    result = run(awards.entity_top_vendors, obligations=lines, reference_tabs=tabs)
    assert_same_rows(
        result, [("TB", 2022, rank, *vendor) for rank, vendor in enumerate(expected, 1)]
    )


def test_travel_spend(run):
    # Excel serial dates 44834 and 44835 are the last day of fiscal year 2022 and the first day of fiscal year 2023.
    trips = [
        ("t_2023-01-31", "1", "North", "North", "Visit", "44834", "900"),
        ("t_2023-02-28", "1", "North", "South", "Visit", "44835", "100"),
        ("t_2023-01-31", "2", "North", "North", "Visit", "44835", "20"),
        ("t_2023-01-31", "3", "North", "North", "Visit", "44834", "pending"),
    ]
    spend = run(travel.travel_spend_by_year, trips=trips)
    assert_same_rows(
        spend, [(2023, "North", 2, 0, 120, 100), (2022, "North", 1, 1, 0, 0)]
    )


def test_mechanism_cycle_changes(run):
    history = [
        ("2019", "TBD", 10),
        ("2021", "Ana", 4),
        ("2021", "Ana", 3),
        ("2022", "Ben", None),
        ("2023", "Ben", 9),
    ]
    lines = [
        make_budget_line(1, partner, amount, cycle)
        for cycle, partner, amount in history
    ]
    assert_same_rows(
        run(budget.mechanism_cycle_changes, budget_lines=lines),
        [
            (1, "2019", 10, "TBD", None, None, "new"),
            (1, "2021", 7, "Ana", "2019", -3, "named"),
            (1, "2022", None, "Ben", "2021", None, "replaced"),
            (1, "2023", 9, "Ben", "2022", None, "same"),
        ],
    )


def test_unit_portfolio(run):
    summaries = run(
        portfolio.unit_portfolio,
        budget_lines=[
            make_budget_line(1, "Ana", 10),
            make_budget_line(1, "Ana", 10),
            make_budget_line(2, "Ana", 99, "2021 COP"),
        ],
        plan_lines=[make_plan_line("1", 5), make_plan_line("1", 99, "approved")],
        subawards=[
            {"subaward_pop_country_name": "North", "subawardee_name": name}
            for name in ("Ana", "Ana", None)
        ],
        trips=[
            {"source_file": "t", "benefitting_country": "South", "trip_number": number}
            for number in "112"
        ],
    )
    assert_same_rows(summaries, [("North", 20, 1, 5, 1, 0), ("South", 0, 0, 0, 0, 2)])
