"""Small queries that each apply one column function to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.functions import aggregates, convert, logic, text
from grantloom.operators.joins import lookup
from grantloom.sources.exports import read_report_dates
from grantloom.sources.tables import Inputs
from grantloom.trial import TRIAL_DATE


def sum_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum funding by planning cycle and mechanism, returning null if any line has a null amount."""
    by_mechanism = (
        Inputs(spark, data_dir)
        .table("budget_lines")
        .groupBy("planning_cycle", "mechanism_id")
    )
    return by_mechanism.agg(
        aggregates.strict_sum("total_planned_funding").alias("funding")
    )


def max_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fiscal year per award, or null if any line has a null fiscal year."""
    by_award = Inputs(spark, data_dir).table("obligations").groupBy("document_number")
    return by_award.agg(aggregates.strict_max("original_fy").alias("latest_fy"))


def count_distinct_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct awards per officer, treating null award numbers as one additional value."""
    by_officer = Inputs(spark, data_dir).table("obligations").groupBy("cor_aor_name")
    return by_officer.agg(aggregates.n_distinct("document_number").alias("awards"))


def flag_multi_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag awards that have more than one distinct vendor in the register."""
    by_award = Inputs(spark, data_dir).table("award_register").groupBy("award_number")
    return by_award.agg(
        aggregates.is_multi_valued("vendor_name").alias("multiple_vendors")
    )


def sole_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's type, or null if its classifications conflict."""
    by_partner = Inputs(spark, data_dir).table("partner_types").groupBy("partner_name")
    return by_partner.agg(aggregates.sole_value("partner_type").alias("partner_type"))


def case_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify historical statuses as staffing, open or settled; null or "Other" statuses map to null."""
    status = F.col("status_all_hp")
    outcome = logic.first_match(
        (F.col("staffing_or_operations") == "Yes", "staffing"),
        (status.isNull() | status.contains("Other"), None),
        (status.contains("TBD"), "open"),
        default="settled",
    )
    return (
        Inputs(spark, data_dir)
        .table("status_history")
        .select("line_id", outcome.alias("outcome"))
    )


def if_else_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line as an obligation or a de-obligation, or null if its amount is null."""
    line_type = logic.if_else(
        F.col("obligated_amount") < 0, "de-obligation", "obligation"
    )
    return (
        Inputs(spark, data_dir)
        .table("obligations")
        .select("line_id", line_type.alias("kind"))
    )


def fill_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subaward's place-of-performance country, falling back to the subawardee's country."""
    country = F.coalesce("subaward_pop_country_name", "subawardee_country_name").alias(
        "country"
    )
    return (
        Inputs(spark, data_dir)
        .table("subawards")
        .select("document_number", "subaward_number", country)
    )


def boolean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag budget lines using three-valued logic, so a null input may produce a null flag."""
    is_tbd = F.col("partner_name") == "TBD"
    is_funded = F.col("total_planned_funding") > 0
    flags = (is_tbd & is_funded).alias("funded_tbd"), (is_tbd | ~is_funded).alias(
        "needs_attention"
    )
    return Inputs(spark, data_dir).table("budget_lines").select("line_id", *flags)


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each obligation line has a null award number and whether it has a non-null date."""
    flags = F.isnull("document_number").alias("no_award"), F.isnotnull(
        "obligation_date"
    ).alias("dated")
    return Inputs(spark, data_dir).table("obligations").select("line_id", *flags)


def in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag register rows coded to a disease programme; a null coding returns false."""
    is_programme = logic.in_set("original_coding", ["PMI", "TB", "NTD", "GHS"])
    return (
        Inputs(spark, data_dir)
        .table("award_register")
        .withColumn("disease_programme", is_programme)
    )


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder award numbers in the plan lines with null."""
    award_number = logic.nullify(
        "award_number", ["N/A", "Not Applicable", "To be Determined"], "TBD"
    )
    return (
        Inputs(spark, data_dir)
        .table("plan_lines")
        .select("line_id", award_number.alias("award_number"))
    )


def regex_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plan lines whose narrative mentions salaries or payroll (case-sensitive)."""
    mentions_pay = text.contains_pattern("im_narrative", "salar(y|ies)|payroll").alias(
        "mentions_pay"
    )
    return Inputs(spark, data_dir).table("plan_lines").select("line_id", mentions_pay)


def regex_detect_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plan lines whose name contains "program" or "oversight" (case-insensitive)."""
    name_matches = text.contains_pattern(
        "im_name", "program|oversight", ignore_case=True
    ).alias("sounds_central")
    return Inputs(spark, data_dir).table("plan_lines").select("line_id", name_matches)


def regex_detect_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each award's manual coding, as a regex, against every office assigned to its subawards."""
    inputs = Inputs(spark, data_dir)
    offices_df = (
        inputs.table("subaward_baseline")
        .select("contract_piid", "aor_office")
        .distinct()
    )
    joined_df = lookup(
        inputs.table("award_register"), offices_df, {"award_number": "contract_piid"}
    )
    return joined_df.withColumn(
        "office_agrees", text.contains_column_pattern("aor_office", "original_coding")
    )


def regex_replace_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all punctuation and then any trailing " Ltd" from subawardee names."""
    short_name = text.remove_patterns("subawardee_name", r"\p{P}", r" Ltd\z").alias(
        "short_name"
    )
    return (
        Inputs(spark, data_dir).table("subawards").select("subawardee_name", short_name)
    )


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each obligation line's area code and name, rendering nulls as "NA"."""
    area = text.concat_text("program_area", "program_area_name").alias("area")
    return Inputs(spark, data_dir).table("obligations").select("line_id", area)


def substring_from_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last ten characters of each trip's file stem, where a date is expected."""
    stem_suffix = text.last_characters(text.file_stem("source_file"), 10).alias(
        "stem_ending"
    )
    return Inputs(spark, data_dir).table("trips").select("trip_number", stem_suffix)


def to_integer_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan line's raw mechanism number alongside its parsed integer value."""
    parsed_number = convert.to_integer("im_number").alias("cleaned")
    return (
        Inputs(spark, data_dir)
        .table("plan_lines")
        .select("line_id", "im_number", parsed_number)
    )


def parse_mdy_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count obligation workbooks by the date parsed from their month-first report timestamp."""
    report_dates_df = read_report_dates(
        Inputs(spark, data_dir).deliveries("obligations")
    )
    return report_dates_df.groupBy("as_of_date").agg(F.count("*").alias("files"))


def date_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date suffix of each delivered file's name, or return null if there is none."""
    file_date = convert.file_date("file_name").alias("file_date")
    return (
        Inputs(spark, data_dir)
        .table("export_files")
        .select("file_id", "file_name", file_date)
    )


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run date to every register row."""
    register_df = Inputs(spark, data_dir).table("award_register")
    return register_df.withColumn("date_added", convert.format_run_date(TRIAL_DATE))
