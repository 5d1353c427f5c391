"""Remove boilerplate lines shared across many sites, such as menus, banners and footers.

Lines are scored by distinct site count rather than frequency, so repetition within one site does
not cause removal. Lines are compared by a 64-bit hash after trimming whitespace. Implemented
entirely with native Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.names import ColumnOrName, column
from grantloom.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_key,
    flatten_doc,
    join_results,
)
from grantloom.llm.expressions import let
from grantloom.llm.joins import null_safe_join, skew_join
from grantloom.workspace import materialize

MIN_SITES = 10
SKETCH_BITS = 12

# A document is classified as a copy if cross-site lines make up at least this fraction of its characters.
COPIED_TEXT_RATIO = 0.5
# A line is body text of a copy if more than this fraction of the distinct texts containing it are copies.
BODY_TEXT_RATIO = 0.2

_WHITESPACE = " \t\r\f\v"
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    *,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on ``min_sites`` or more distinct sites.

    All rows are kept; a text containing only boilerplate becomes empty. Null texts stay null, and blank
    lines are never removed. Null sites count as a single site, and ids do not affect the result. Adds
    ``n_lines`` (before removal, 0 for a null text) and ``removed_lines`` (zero-based line numbers),
    overwriting columns of the same names. Texts are never truncated, and empty input returns no rows.
    """
    return flatten_doc(
        _strip_boilerplate_lines(docs, site, min_sites, sketch_bits),
        text=F.col("text"),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        removed_lines=F.coalesce("removed", F.array()),
    )


def drop_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    *,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_copies: bool = False,
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but add no columns and drop rows left blank by the removal.

    By default, a text copied across many sites is dropped along with all its copies. With ``spare_copies``,
    a document made up mostly of cross-site lines is excluded from the site counts, and loses only lines that
    nearly always appear as boilerplate around other content. Its body is preserved so that deduplication
    can keep one copy.
    """
    stripped = _strip_boilerplate_lines(
        docs, site, min_sites, sketch_bits, spare_copies
    )
    return flatten_doc(
        stripped.where(F.isnull("removed") | F.col("text").rlike(r"\S")),
        text=F.col("text"),
    )


def hash_lines(docs: DataFrame, site: ColumnOrName = "source") -> DataFrame:
    """Return one row per non-blank line, with the document key, ``site``, ``line_no`` and ``line_hash``.

    ``share`` is the line's length as a fraction of the document's length.
    """
    lines = select_with_key(
        docs, column(site).alias("site"), "text", F.length("text").alias("n_chars")
    )
    lines = lines.select(
        *DOC_KEY_COLUMNS,
        "site",
        "n_chars",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    share = F.expr("float(length(line) / n_chars) AS share")
    return lines.where(trimmed != "").select(
        *DOC_KEY_COLUMNS,
        "site",
        "line_no",
        F.xxhash64(trimmed).alias("line_hash"),
        share,
    )


def find_boilerplate_lines(
    lines: DataFrame, *, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` that occurs on ``min_sites`` or more distinct sites.

    ``lines`` is the materialized output of :func:`hash_lines`. Each task builds HyperLogLog sketches with
    ``2**sketch_bits`` buckets, which the aggregation merges. Estimates within the error margin of the
    threshold fall back to an exact count. ``is_exact`` indicates whether ``n_sites`` is exact or estimated.
    """
    if min_sites < 2:
        raise ValueError("a line must be on at least two sites to be shared")
    margin = _hll_error_margin(min_sites, sketch_bits)
    estimates = lines.groupBy("line_hash").agg(
        _estimate_distinct_sites(sketch_bits).alias("n_sites")
    )
    candidates = materialize(estimates.where(F.col("n_sites") >= min_sites - margin))
    is_above_margin = F.col("n_sites") >= min_sites + margin

    borderline = candidates.where(~is_above_margin).select("line_hash")
    sites = skew_join(
        lines.select("line_hash", "site"), borderline, ["line_hash"], "left_semi"
    ).distinct()
    exact_counts = sites.groupBy("line_hash").agg(F.count("*").alias("n_sites"))
    exact_counts = exact_counts.where(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return materialize(
        candidates.where(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _strip_boilerplate_lines(
    docs: DataFrame,
    site: ColumnOrName,
    min_sites: int,
    sketch_bits: int,
    spare_copies: bool = False,
) -> DataFrame:
    """Return each ``doc`` with its original ``lines``, the ``removed`` line numbers and the cleaned ``text``."""

    def filter_to_boilerplate(
        lines: DataFrame, reference_lines: DataFrame
    ) -> DataFrame:
        hashes = find_boilerplate_lines(
            reference_lines, min_sites=min_sites, sketch_bits=sketch_bits
        ).select("line_hash")
        return skew_join(lines, hashes, ["line_hash"], "left_semi")

    lines = materialize(hash_lines(docs, site))
    matches = filter_to_boilerplate(lines, reference_lines=lines)
    if spare_copies:
        matches = materialize(matches.distinct())
        copy_flags = matches.groupBy(*DOC_KEY_COLUMNS, "site").agg(
            (F.sum("share") >= COPIED_TEXT_RATIO).alias("in_copy")
        )
        matches = materialize(
            null_safe_join(matches, copy_flags, [*DOC_KEY_COLUMNS, "site"])
        )
        line_variants = matches.select("line_hash", "variant", "in_copy").distinct()
        body_flags = line_variants.groupBy("line_hash").agg(
            (F.avg(F.col("in_copy").cast("int")) > BODY_TEXT_RATIO).alias("in_copy")
        )
        removable = skew_join(
            matches,
            materialize(body_flags.where("in_copy")),
            ["line_hash", "in_copy"],
            "left_anti",
        )
        matches = filter_to_boilerplate(
            materialize(removable), reference_lines=matches.where("NOT in_copy")
        )
    matches = materialize(
        matches.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        )
    )

    def rebuild_text(doc_lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    joined = join_results(docs, matches).withColumn("lines", F.split("doc.text", "\n"))
    return joined.withColumn(
        "text", F.nvl2("removed", let(F.col("lines"), rebuild_text), "doc.text")
    )


def _estimate_distinct_sites(sketch_bits: int) -> Column:
    """Estimate the distinct site count. Sites are hashed first because the sketch skips null and empty values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))


def _hll_error_margin(min_sites: int, sketch_bits: int) -> int:
    """Return the error margin of a HyperLogLog estimate near the threshold."""
    standard_error = 1.04 / math.sqrt(1 << sketch_bits)
    return math.ceil(_MARGIN_STANDARD_ERRORS * standard_error * min_sites) + 1
