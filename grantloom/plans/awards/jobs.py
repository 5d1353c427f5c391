"""Jobs that publish the award list and related tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.convert import report_date
from grantloom.operators.joins import lookup, anti_join
from grantloom.plans.awards import ledger, master, obligations
from grantloom.plans.lookups import LOOKUPS_TABLE, VENDORS, read_tab
from grantloom.plans.subawards.baseline import read_assignments
from grantloom.sinks.archive import archive_by_day
from grantloom.sinks.history import write_snapshot
from grantloom.sinks.staging import stage
from grantloom.sinks.store import TableStore
from grantloom.sources import exports
from grantloom.sources.deliveries import newest
from grantloom.sources.tables import Inputs
from grantloom.workspace import run_concurrently, materialize

# Stored in the shared lookup document.
AWARDS_TABLE = "awards"

ARCHIVE_TABLE = "obligation_archive"
LOADED_ROWS_TABLE = "obligation_rows"
MERGED_OBLIGATIONS_TABLE = "obligations_merged"
SUMMARY_ROWS_TABLE = "award_summary_rows"
AMBIGUOUS_VENDORS_TABLE = "ambiguous_vendors"
RUNNING_AWARDS_TABLE = "running_awards"
LEDGER_TABLE = "obligation_ledger"
FUNDING_SOURCES_TABLE = "subaward_funding_sources"
AUDIT_SAMPLES_TABLE = "obligation_audit_samples"

_LAST_NON_NULL_COLUMNS = ("vendor_name", "managing_organization", "cor_aor_name")
_MAX_PARTS = 16


def run_award_job(inputs: Inputs, store: TableStore, run_date: date) -> None:
    """Archive and load the latest obligation workbooks, and publish the award list from them."""
    areas = read_tab(inputs, store, "areas")
    baseline = read_assignments(inputs, store)
    files = newest(inputs.deliveries("obligations"))
    run_concurrently(
        store.spark,
        lambda: archive_by_day(store, ARCHIVE_TABLE, files, run_date, are_newest=True),
        lambda: stage(store, LOADED_ROWS_TABLE, exports.load_obligations(files)),
    )
    report_notes = store.read(f"{LOADED_ROWS_TABLE}_notes").where(
        exports.obligation_extract_name() == obligations.PRIMARY_EXTRACT
    )
    as_of = report_notes.agg(F.max(report_date("note")).alias("as_of_date"))
    awards = master.build_master(
        inputs.with_line_ids(store.read(LOADED_ROWS_TABLE), files), areas, as_of
    )
    store.document(LOOKUPS_TABLE).replace(
        AWARDS_TABLE, master.with_offices(awards, baseline)
    )


def publish_awards(inputs: Inputs, store: TableStore) -> None:
    """Publish the award list from the obligations table.

    The as-of date is specific to that extract, so it is always read from the inputs, never from the store.
    """
    as_of = master.get_as_of_date(inputs.tab("parameters"))
    awards = master.build_master(
        inputs.table("obligations"), read_tab(inputs, store, "areas"), as_of
    )
    awards = master.with_offices(awards, read_assignments(inputs, store))
    store.document(LOOKUPS_TABLE).replace(AWARDS_TABLE, awards)


def publish_merged_obligations(inputs: Inputs, store: TableStore) -> None:
    """Publish the two obligation extracts as one deduplicated table."""
    store.replace(
        MERGED_OBLIGATIONS_TABLE,
        obligations.merge_extracts(inputs.table("obligations")),
    )


def publish_ledger(inputs: Inputs, store: TableStore) -> None:
    """Publish the merged obligation lines with running balances per award."""
    store.replace(
        LEDGER_TABLE, ledger.compute_running_balances(inputs.table("obligations"))
    )


def trace_funding(inputs: Inputs, store: TableStore) -> None:
    """Publish the obligation lines that fund each subaward, along with any uncovered amounts."""
    store.replace(
        FUNDING_SOURCES_TABLE,
        ledger.allocate_funding_sources(
            inputs.table("obligations"), inputs.table("subawards")
        ),
    )


def draw_audit_sample(inputs: Inputs, store: TableStore, run_date: date) -> None:
    """Write the audit sample as the snapshot for ``run_date``, preserving the snapshots of other dates."""
    sample = ledger.audit_sample(inputs.table("obligations"), run_date)
    write_snapshot(store, AUDIT_SAMPLES_TABLE, sample, run_date, dict(sample.dtypes))


def publish_vendors(inputs: Inputs, store: TableStore) -> None:
    """Publish the award-to-vendor lookup, and a separate table of the awards with multiple matches in it."""
    summaries = stage(
        store,
        SUMMARY_ROWS_TABLE,
        exports.load_award_vendors(inputs.deliveries("award_summary")),
    )
    document = store.document(LOOKUPS_TABLE)
    document.replace(VENDORS, master.get_vendor_pairs(summaries))
    store.replace(AMBIGUOUS_VENDORS_TABLE, document.read(VENDORS).where("ambiguous"))


def merge_fiscal_years(inputs: Inputs, store: TableStore) -> None:
    """Incrementally upsert the obligations into the running award table, one fiscal year per batch.

    Each award stores its per-year summaries in ``years``, and a batch contains only new or changed
    summaries. A restart therefore resumes where the last run stopped, and a late-arriving line updates
    its year. The input must contain all lines to date for every award and year that it includes.
    """
    summaries = _summarise_by_fiscal_year(
        obligations.filter_award_lines(inputs.table("obligations"))
    )
    if store.exists(RUNNING_AWARDS_TABLE):
        existing_summaries = store.read(RUNNING_AWARDS_TABLE).selectExpr(
            "document_number", "inline(years)"
        )
        summaries = anti_join(summaries, existing_summaries, is_distinct=True)
    # Materialize by year so that the obligations are read once and each batch scans only its own partition.
    summaries = materialize(summaries, partition_by=["original_fy"])
    years = [
        row.original_fy for row in summaries.select("original_fy").distinct().collect()
    ]

    for year in sorted(years, key=lambda year: (year is not None, year)):
        label = f"batch {len(store.labels(RUNNING_AWARDS_TABLE)) + 1}: fiscal year {'unknown' if year is None else year}"
        _merge_batch(
            store, summaries.where(F.col("original_fy").eqNullSafe(year)), label
        )
        if store.part_count(RUNNING_AWARDS_TABLE) >= _MAX_PARTS:
            store.compact(RUNNING_AWARDS_TABLE)
    if not store.exists(RUNNING_AWARDS_TABLE):
        _merge_batch(store, summaries, label=None)


def _summarise_by_fiscal_year(lines: DataFrame) -> DataFrame:
    return lines.groupBy("original_fy", "document_number").agg(
        *(
            F.expr(f"max_by({c}, IF({c} IS NULL, NULL, line_id)) AS {c}")
            for c in _LAST_NON_NULL_COLUMNS
        ),
        F.count("*").alias("line_count"),
    )


def _merge_batch(store: TableStore, batch: DataFrame, label: str | None) -> None:
    """Upsert only the awards in the batch, merged with their existing summaries for other years."""
    summary = F.struct("original_fy", *_LAST_NON_NULL_COLUMNS, "line_count")
    awards = batch.select(
        "document_number", "original_fy", F.array(summary).alias("years")
    )
    if store.exists(RUNNING_AWARDS_TABLE):
        existing_awards = store.read_keys(RUNNING_AWARDS_TABLE, batch).selectExpr(
            "document_number", "years AS stored"
        )
        other_years_expr = "filter(coalesce(stored, array()), year -> NOT year.original_fy <=> original_fy)"
        awards = lookup(awards, existing_awards, ["document_number"])
        awards = awards.withColumn(
            "years", F.expr(f"sort_array(concat(years, {other_years_expr}), false)")
        )
    awards = awards.selectExpr(
        "document_number",
        *(
            f"get(array_compact(years.{name}), 0) AS {name}"
            for name in _LAST_NON_NULL_COLUMNS
        ),
        "array_min(years.original_fy) AS first_fy",
        "array_max(years.original_fy) AS last_fy",
        "aggregate(years.line_count, 0L, (total, lines) -> total + lines) AS line_count",
        "bigint(size(years)) AS batches",
        "years",
    )
    store.upsert(RUNNING_AWARDS_TABLE, awards, ["document_number"], label=label)
