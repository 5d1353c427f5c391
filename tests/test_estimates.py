"""Test approximate aggregates against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest

from grantloom.functions.sql import CLEAN_IM_NUMBER
from grantloom.models import offices, partners, queries, segments, staffing
from grantloom.models.classifier import TextClassifier
from grantloom.plans.awards import queries as awards
from grantloom.plans.budget.matrix import AREA_COLUMNS
from grantloom.plans.budget.sql import REPORT_LINES
from grantloom.plans.subawards import queries as subawards
from grantloom.sources.tables import Inputs
from tests.support.build import make_df, write_inputs
from tests.support.compare import assert_matches_sql, assert_same_rows, connect


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.1"))


def run_exact_query(inputs, query):
    with connect(inputs.root) as connection:
        return connection.sql(query).fetchall()


def compute_accuracies(rows):
    """Return the test-set accuracy of the model and of the majority-class baseline."""
    majority_label = Counter(
        label for split, label, _ in rows if split == "train"
    ).most_common(1)[0][0]
    is_correct = [
        (label == predicted, label == majority_label)
        for split, label, predicted in rows
        if split == "test"
    ]
    return tuple(np.mean(is_correct, axis=0))


def test_approx_distinct_subawardees_is_within_five_percent(spark, inputs):
    query = """
        SELECT 2 - grouping(managing_organization) - grouping(original_fy), managing_organization,
            original_fy, count(*), count(DISTINCT subawardee_name)
        FROM subawards WHERE subawardee_name IS NOT NULL GROUP BY ROLLUP (managing_organization, original_fy)
    """
    exact = {row[:4]: row[4] for row in run_exact_query(inputs, query)}
    estimates = subawards.approx_distinct_subawardees(spark, inputs.root).collect()
    assert_same_rows([row[:4] for row in estimates], exact)
    assert all(
        abs(row[4] - exact[row[:4]]) <= max(2, 0.05 * exact[row[:4]])
        for row in estimates
    )


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, inputs
):
    query = """
        SELECT program_area, original_fy, count(*), list(obligated_amount ORDER BY obligated_amount)
        FROM obligations WHERE obligated_amount > 0 GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_exact_query(inputs, query)}
    estimates = awards.approx_obligation_quantiles(spark, inputs.root).collect()
    assert_same_rows([row[:3] for row in estimates], exact)
    for row in estimates:
        for quantile, amount in zip((0.5, 0.9, 0.99), row[3:]):
            lower_rank = bisect_left(exact[row[:3]], amount)
            upper_rank = bisect_right(exact[row[:3]], amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * row.n + 1
                and upper_rank >= (quantile - 0.005) * row.n - 1
            )


def test_office_classifier_beats_baseline_and_saved_model_scores_new_rows(
    spark, inputs, store
):
    offices.suggest_offices(inputs, store)
    suggestions_df = store.read(offices.SUGGESTIONS_TABLE)
    labels_sql = """
        WITH votes AS (
            SELECT subaward_description, aor_office, count(aor_office) AS n, min(subaward_action_date) AS day
            FROM subaward_baseline GROUP BY ALL
            UNION ALL SELECT subaward_description, NULL, 0, NULL FROM subawards
        )
        SELECT subaward_description,
            CASE WHEN max(n) = 0 THEN 'new' WHEN min(day) >= '2022-01-01' THEN 'test' ELSE 'train' END
                AS data_split,
            first(aor_office ORDER BY n DESC, aor_office) AS known_office
        FROM votes WHERE subaward_description IS NOT NULL GROUP BY 1
    """
    assert_matches_sql(
        suggestions_df.drop("predicted_office", "confidence"), labels_sql, inputs.root
    )
    rows = suggestions_df.collect()
    model_accuracy, baseline_accuracy = compute_accuracies([row[1:4] for row in rows])
    assert model_accuracy >= baseline_accuracy + 0.25 and all(
        0 <= row.confidence <= 1 for row in rows
    )
    report = store.read(f"{offices.SUGGESTIONS_TABLE}_report").first()
    assert (report.accuracy, report.commonest_accuracy) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )

    new_df = make_df(spark, {"text": "string"}, [(rows[0].subaward_description,)])
    assert (
        TextClassifier.load(store, offices.SUGGESTIONS_TABLE)
        .score(new_df)
        .first()
        .predicted
        == rows[0][3]
    )


def test_partner_type_classifier_beats_baseline(inputs, store):
    partners.suggest_partner_types(inputs, store)
    suggestions_df = store.read(partners.SUGGESTIONS)
    labels_sql = """
        WITH votes AS (
            SELECT partner_name,
                count(*) FILTER (partner_type = 'Local')
                - count(*) FILTER (partner_type = 'International') AS lead
            FROM (SELECT DISTINCT * FROM partner_types) GROUP BY ALL
        )
        SELECT partner_name,
            CASE WHEN coalesce(lead, 0) = 0 THEN 'new' WHEN min(mechanism_id) % 5 = 0 THEN 'test'
                ELSE 'train' END AS data_split,
            CASE WHEN lead > 0 THEN 'Local' WHEN lead < 0 THEN 'International' END AS known_type
        FROM budget_lines LEFT JOIN votes USING (partner_name) WHERE partner_name <> 'TBD' GROUP BY 1, lead
    """
    assert_matches_sql(
        suggestions_df.drop("predicted_type", "p_local"), labels_sql, inputs.root
    )
    rows = suggestions_df.collect()
    model_accuracy, baseline_accuracy = compute_accuracies([row[1:4] for row in rows])
    assert model_accuracy >= baseline_accuracy + 0.2
    assert all(
        0 <= row.p_local <= 1 and (row.p_local >= 0.5) == (row[3] == "Local")
        for row in rows
    )


def test_staffing_classifier_meets_auc_threshold(inputs, store):
    staffing.suggest_staffing(inputs, store)
    suggestions_df = store.read(staffing.SUGGESTIONS)
    labels_sql = f"""
        WITH answers AS (
            SELECT im_number, bool_and(staffing_or_operations = 'Yes') AS known_staffing FROM status_history
            WHERE staffing_or_operations IN ('Yes', 'No')
            GROUP BY ALL HAVING count(DISTINCT staffing_or_operations) = 1
        )
        SELECT im_number, CASE WHEN known_staffing IS NULL THEN 'new' WHEN im_number % 5 = 0 THEN 'test'
            ELSE 'train' END AS data_split, known_staffing
        FROM (SELECT DISTINCT {CLEAN_IM_NUMBER} AS im_number FROM plan_lines c WHERE plan_version = 'current')
        LEFT JOIN answers USING (im_number) WHERE im_number IS NOT NULL
    """
    assert_matches_sql(suggestions_df.drop("p_staffing"), labels_sql, inputs.root)
    test_rows = suggestions_df.where("data_split = 'test'").collect()
    pos_scores, neg_scores = (
        [row.p_staffing for row in test_rows if row.known_staffing is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= 0.8 and all(0 <= p <= 1 for p in pos_scores + neg_scores)
    report = store.read(f"{staffing.SUGGESTIONS}_report").first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.01)


def test_segments_are_compact_and_report_distance_to_assigned_centroid(inputs, store):
    segments.segment_mechanisms(inputs, store)
    sums = ", ".join(
        f"coalesce(sum({area}) FILTER ({area} > 0), 0)" for area in AREA_COLUMNS
    )
    query = f"SELECT mechanism_id, {sums} FROM ({REPORT_LINES}) WHERE mechanism_id IS NOT NULL GROUP BY 1"
    funding_by_mechanism = {
        row[0]: row[1:] for row in run_exact_query(inputs, query) if sum(row[1:])
    }
    assignments = store.read(segments.SEGMENTS_TABLE).collect()
    assert_same_rows(
        [row[:2] for row in assignments],
        [(key, sum(amounts)) for key, amounts in funding_by_mechanism.items()],
    )

    profiles = np.array(
        [
            [float(amount / row.area_total) for amount in funding_by_mechanism[row[0]]]
            for row in assignments
        ]
    )
    labels = np.array([row.segment for row in assignments])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert assigned_distances == pytest.approx([row.distance for row in assignments])
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    stored_centroids = (
        store.read(segments.SEGMENT_PROFILES_TABLE)
        .orderBy("segment")
        .select(*AREA_COLUMNS)
        .collect()
    )
    assert np.array(stored_centroids) == pytest.approx(centroids)


@pytest.mark.parametrize(
    ("year", "expected"), [(2021, ("Old", 1.0)), (2022, (None, None))]
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, year, expected):
    baseline = [
        {
            "subaward_description": text,
            "aor_office": office,
            "subaward_action_date": date(year, 1, 1),
        }
        for text, office, year in (("wells", "Old", year), ("nets", "Held out", 2022))
    ]
    input_dir = write_inputs(
        tmp_path, subaward_baseline=baseline, subawards=[{"subaward_description": ""}]
    )
    suggestions_df = queries.predict_subaward_office(spark, input_dir)
    assert_same_rows(
        suggestions_df.select("predicted_office", "confidence"), [expected] * 3
    )


def test_models_handle_single_class_missing_text_and_single_profile(spark, tmp_path):
    line = {"planning_cycle": "2022 COP", "partner_name": "Partner"}
    input_dir = write_inputs(
        tmp_path,
        budget_lines=[
            {**line, "mechanism_id": n, "se": n, "gbv": 2 * n} for n in (1, 3)
        ],
        partner_types=[{"partner_name": "Partner", "partner_type": "International"}],
        plan_lines=[
            {"plan_version": "current", "im_number": number}
            for number in ("1", "5", "x")
        ],
        status_history=[
            {"im_number": n, "staffing_or_operations": "Yes"} for n in (1, 5)
        ],
    )
    assert_same_rows(
        queries.predict_partner_type(spark, input_dir).select("p_local"), [(0.0,)]
    )
    assert_same_rows(
        queries.predict_staffing_mechanisms(spark, input_dir).select("p_staffing"),
        [(1.0,)] * 2,
    )
    assert_same_rows(
        queries.mechanism_area_segments(spark, input_dir),
        [(1, 3, 0, 0.0), (3, 9, 0, 0.0)],
    )


@pytest.mark.parametrize("profiles", [2, 4, 5])
def test_each_distinct_profile_gets_own_segment_despite_many_duplicates(
    spark, tmp_path, profiles
):
    lines = [
        {
            "planning_cycle": "2022 COP",
            "mechanism_id": n,
            "se": 1,
            "gbv": 100**n if n < profiles else 1,
        }
        for n in range(300)
    ]
    assignments = queries.mechanism_area_segments(
        spark, write_inputs(tmp_path, budget_lines=lines)
    ).collect()
    assert len(assignments) == 300 and {row.segment for row in assignments} == set(
        range(profiles)
    )
