"""Check that every query expressible in SQL returns the same columns, types and rows as its reference SQL."""

import pytest

from grantloom.functions import queries as functions
from grantloom.functions import sql as functions_sql
from grantloom.operators import queries as operators
from grantloom.operators import sql as operators_sql
from grantloom.plans.awards import queries as awards
from grantloom.plans.awards import sql as awards_sql
from grantloom.plans.budget import queries as budget
from grantloom.plans.budget import sql as budget_sql
from grantloom.plans.intake import queries as intake
from grantloom.plans.intake import sql as intake_sql
from grantloom.plans.operating_plan import queries as plan
from grantloom.plans.operating_plan import sql as plan_sql
from grantloom.plans.portfolio import queries as portfolio
from grantloom.plans.portfolio import sql as portfolio_sql
from grantloom.plans.subawards import queries as subawards
from grantloom.plans.subawards import sql as subawards_sql
from grantloom.plans.travel import queries as travel
from grantloom.plans.travel import sql as travel_sql
from grantloom.sinks import queries as sinks
from grantloom.sinks import sql as sinks_sql
from grantloom.sources import queries as sources
from grantloom.sources import sql as sources_sql
from grantloom.sources.tables import SCHEMAS
from grantloom.streaming import queries as streaming
from grantloom.streaming import sql as streaming_sql
from tests.support.build import write_inputs
from tests.support.compare import assert_matches_sql
from tests.support.hostile import generate_adversarial_rows
from tests.support.settings import spark_settings

REFERENCE_QUERIES = {
    awards.obligations_merged: awards_sql.MERGED_OBLIGATIONS,
    awards.award_master: awards_sql.AWARD_MASTER,
    awards.award_offices: awards_sql.AWARD_OFFICES,
    awards.prime_awards: awards_sql.PRIME_AWARDS,
    awards.prime_awards_publish: awards_sql.PRIME_AWARDS,
    awards.award_coding_audit: awards_sql.CODING_AUDIT,
    awards.award_entities_repaired: awards_sql.REPAIRED_ENTITIES,
    awards.award_attribute_conflicts: awards_sql.ATTRIBUTE_CONFLICTS,
    awards.award_master_upsert: awards_sql.RUNNING_AWARDS,
    awards.award_officer_history: awards_sql.OFFICER_PERIODS,
    awards.obligations_by_fiscal_year: awards_sql.TOTALS_BY_FISCAL_YEAR,
    awards.entity_top_vendors: awards_sql.TOP_VENDORS,
    awards.obligation_column_profile: awards_sql.TEXT_PROFILE,
    awards.approx_heavy_keys: awards_sql.HOT_KEYS,
    awards.obligation_running_balance: awards_sql.RUNNING_BALANCES,
    awards.deobligation_later_subawards: awards_sql.SUBAWARDS_AFTER_DEOBLIGATIONS,
    awards.subaward_funding_sources: awards_sql.FUNDING_SOURCES,
    awards.obligation_audit_sample: awards_sql.AUDIT_SAMPLE,
    budget.budget_line_validation: budget_sql.LINE_VALIDATION_RESULTS,
    budget.budget_partner_view: budget_sql.PARTNER_VIEW,
    budget.budget_profile: budget_sql.VALUE_PROFILE,
    budget.budget_matrix: budget_sql.MATRIX,
    budget.budget_matrix_publish: budget_sql.MATRIX,
    budget.budget_mechanisms: budget_sql.MECHANISMS,
    budget.budget_mechanisms_publish: budget_sql.MECHANISMS,
    budget.budget_tbd_counts: budget_sql.TBD_COUNTS,
    budget.budget_area_funding: budget_sql.AREA_FUNDING,
    budget.budget_funding_rollup: budget_sql.FUNDING_ROLLUP,
    budget.local_partner_share: budget_sql.LOCAL_SHARE,
    budget.mechanism_cycle_changes: budget_sql.CYCLE_CHANGES,
    budget.partner_identity_groups: budget_sql.PARTNER_GROUPS,
    budget.budget_cycle_pivot: budget_sql.FUNDING_BY_CYCLE,
    budget.partner_vendor_matches: budget_sql.MATCHING_VENDORS,
    plan.plan_consolidated: plan_sql.CONSOLIDATED,
    plan.plan_tracker_changes: plan_sql.TRACKER_CHANGES,
    plan.plan_tbd_followup: plan_sql.TBD_FOLLOWUP,
    plan.plan_variance: plan_sql.VARIANCE,
    plan.plan_status_duplicates: plan_sql.DUPLICATE_STATUSES,
    plan.plan_support_requests: plan_sql.SUPPORT_REQUESTS,
    plan.plan_enriched: plan_sql.ENRICHED,
    plan.plan_tracker: plan_sql.TRACKER,
    plan.plan_tracker_publish: plan_sql.TRACKER,
    plan.plan_status_repaired: plan_sql.STATUS_TOTALS,
    plan.plan_fanout_audit: plan_sql.FANOUT_LINES,
    plan.plan_stale_tbd_marks: plan_sql.STALE_TBD_STATUSES,
    plan.plan_control_totals: plan_sql.CONTROL_TOTALS,
    subawards.subaward_feed_prepare: subawards_sql.REFRESHED_FEED,
    subawards.review_cycle_job: subawards_sql.CYCLE_QUEUES,
    subawards.review_cycle_indexed: subawards_sql.CYCLE_QUEUES,
    subawards.subaward_office_attribution: subawards_sql.OFFICE_ATTRIBUTION,
    subawards.new_subawards: subawards_sql.NEW_SUBAWARDS,
    subawards.new_subawards_snapshot: subawards_sql.QUEUE_SNAPSHOT,
    subawards.new_awards: subawards_sql.NEW_AWARDS,
    subawards.new_awards_log: subawards_sql.AWARD_LOG,
    subawards.new_awards_log_rerun: subawards_sql.FIRST_SEEN_AWARDS,
    subawards.officer_workload: subawards_sql.OFFICER_WORKLOAD,
    subawards.subaward_changes: subawards_sql.DIFFERENCES,
    subawards.baseline_upsert: subawards_sql.MERGED_BASELINE,
    subawards.subaward_pass_through: subawards_sql.PASS_THROUGH,
    subawards.subaward_local_share: subawards_sql.LOCAL_SHARE,
    subawards.subaward_amount_outliers: subawards_sql.AMOUNT_OUTLIERS,
    subawards.subawardee_respellings: subawards_sql.FUZZY_NAME_MATCHES,
    subawards.subaward_officer_as_of: subawards_sql.OFFICERS_IN_FORCE,
    subawards.unfunded_subawards: subawards_sql.FUNDING_FLAGS,
    travel.travel_load: travel_sql.DATED_TRIPS,
    travel.travel_by_country: travel_sql.TRIPS_BY_COUNTRY,
    travel.travel_mismatch: travel_sql.MISMATCHES,
    travel.travel_extract_changes: travel_sql.EXTRACT_CHANGES,
    travel.travel_spend_by_year: travel_sql.YEARLY_SPEND,
    intake.raw_file_archive: intake_sql.ARCHIVE_INDEX,
    portfolio.reference_store_update: portfolio_sql.UPDATED_LOOKUPS,
    portfolio.lookup_coverage: portfolio_sql.COVERAGE_GAPS,
    portfolio.award_source_reconciliation: portfolio_sql.TRACED_AWARDS,
    portfolio.unit_portfolio: portfolio_sql.UNIT_SUMMARIES,
    streaming.stream_new_subawards: streaming_sql.SUBAWARD_QUEUE,
    streaming.stream_new_awards: streaming_sql.AWARD_QUEUE,
    streaming.stream_obligations_merged: streaming_sql.MERGED_LINES,
    streaming.stream_award_master: streaming_sql.CURRENT_AWARDS,
    streaming.stream_monthly_obligations: streaming_sql.MONTHLY_TOTALS,
    streaming.stream_travel_current: streaming_sql.CURRENT_TRIPS,
    streaming.stream_file_intake: streaming_sql.NEWEST_COPIES,
    streaming.stream_booking_bursts: streaming_sql.BOOKING_BURSTS,
    streaming.stream_unfunded_subawards: subawards_sql.FUNDING_FLAGS,
    sources.scan_named_table: sources_sql.PARTNER_TYPES_WITH_UNITS,
    sinks.sink_overwrite: sinks_sql.REPLACED_PARTNER_TYPES,
    sinks.sink_append: sinks_sql.SUBAWARD_LOG,
    sinks.sink_dated_snapshot: sinks_sql.ANSWER_SNAPSHOT,
    sinks.archive_raw_files: sinks_sql.ARCHIVED_COPIES,
    operators.select_columns: operators_sql.ASSIGNMENTS,
    operators.drop_columns: operators_sql.SHORT_PLAN_LINES,
    operators.select_column_range: operators_sql.MECHANISM_COLUMNS,
    operators.drop_column_range: operators_sql.PARTNER_EXPORT,
    operators.drop_columns_matching: operators_sql.OBLIGATIONS_WITHOUT_AREAS,
    operators.rename_columns: operators_sql.RENAMED_REGISTER,
    operators.relocate_columns: operators_sql.REARRANGED_STATUSES,
    operators.derive_columns: operators_sql.IN_COUNTRY_TRIPS,
    operators.filter_compare: operators_sql.OWN_AREA_OBLIGATIONS,
    operators.filter_not_null: operators_sql.COMPLETE_STATUSES,
    operators.filter_pattern: operators_sql.BUREAU_SUBAWARDS,
    operators.drop_report_footer: operators_sql.BUDGET_WITHOUT_FOOTERS,
    operators.join_left_natural: operators_sql.LINES_WITH_PARTNER_TYPE,
    operators.join_left_fanout: operators_sql.LINE_ENTITIES,
    operators.join_left_mapped: operators_sql.COMPARED_VENDORS,
    operators.join_conditional_lookup: operators_sql.CURRENT_VENDORS,
    operators.join_override_fallback: operators_sql.STATUS_ENTITIES,
    operators.join_anti_natural: operators_sql.LINES_WITHOUT_PARTNER_TYPE,
    operators.join_anti_mapped: operators_sql.UNOBLIGATED_AWARDS,
    operators.attach_scalar_row: operators_sql.REGISTER_WITH_AS_OF_DATE,
    operators.count_by: operators_sql.LINE_COUNTS,
    operators.ordered_string_agg: operators_sql.UNIT_ENTITIES,
    operators.distinct_rows: operators_sql.DEDUPLICATED_BUDGET_LINES,
    operators.distinct_columns: operators_sql.VENDOR_PAIRS,
    operators.collapse_with_total: operators_sql.ACCOUNTS_WITH_UNIT_TOTALS,
    operators.first_row_per_key: operators_sql.FIRST_LINES,
    operators.flag_duplicate_keys: operators_sql.FLAGGED_DUPLICATE_ANSWERS,
    operators.sort_nulls_last: operators_sql.SORTED_BUDGET,
    operators.union_by_name: operators_sql.FEED_AND_BASELINE,
    operators.union_distinct: operators_sql.MERGED_EXTRACTS,
    operators.unpivot_range: operators_sql.AREA_AMOUNTS,
    operators.positive_column_tags: operators_sql.FUNDED_AREAS,
    functions.sum_strict: functions_sql.MECHANISM_FUNDING,
    functions.max_strict: functions_sql.LATEST_FISCAL_YEARS,
    functions.count_distinct_with_null: functions_sql.AWARDS_PER_OFFICER,
    functions.flag_multi_valued: functions_sql.MULTIPLE_VENDORS,
    functions.sole_value_per_key: functions_sql.AGREED_PARTNER_TYPES,
    functions.case_rules: functions_sql.STATUS_OUTCOMES,
    functions.if_else_strict: functions_sql.BOOKING_KINDS,
    functions.fill_from_column: functions_sql.SUBAWARD_COUNTRIES,
    functions.boolean_flags: functions_sql.BUDGET_FLAGS,
    functions.null_flags: functions_sql.MISSING_VALUE_FLAGS,
    functions.in_set: functions_sql.DISEASE_CODINGS,
    functions.nullify_sentinels: functions_sql.REAL_AWARD_NUMBERS,
    functions.regex_detect: functions_sql.PAY_MENTIONS,
    functions.regex_detect_ignore_case: functions_sql.CENTRAL_NAMES,
    functions.regex_detect_column: functions_sql.CODED_OFFICES,
    functions.regex_replace_all: functions_sql.SHORT_NAMES,
    functions.concat_text: functions_sql.AREA_KEYS,
    functions.substring_from_end: functions_sql.STEM_ENDINGS,
    functions.to_integer_lenient: functions_sql.CLEANED_NUMBERS,
    functions.date_from_file_name: functions_sql.FILE_DATES,
    functions.stamp_run_date: functions_sql.DATED_REGISTER,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), REFERENCE_QUERIES[query], sample)


@pytest.fixture(scope="module")
def hostile(tmp_path_factory):
    tables = {name: generate_adversarial_rows(name, seed=1) for name in SCHEMAS}
    return write_inputs(tmp_path_factory.mktemp("hostile"), **tables)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_adversarial_rows_with_non_default_conf(
    spark, hostile, query
):
    conf_overrides = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with spark_settings(spark, conf_overrides):
        assert_matches_sql(query(spark, hostile), REFERENCE_QUERIES[query], hostile)
