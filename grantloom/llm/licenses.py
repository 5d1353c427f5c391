"""License detection by matching digests of normalized text.

A text matches only if it equals a known license variant in full, ignoring case, punctuation, whitespace,
list numbering, copyright statements and equivalent spellings. Lookups use the whole document, each
whole paragraph and each whole line, so a sentence that merely mentions a license does not match.
A multi-paragraph variant also matches a *passage*: consecutive paragraphs with the same digests, such as
a source file header. Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm import license_catalog
from grantloom.llm.documents import DOC_KEY_COLUMNS, select_with_key
from grantloom.llm.joins import skew_join
from grantloom.workspace import materialize

# Spellings used interchangeably in license texts, lowercased and without punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
# A copyright statement extends to the end of the line or to the start of a license text or notice.
_LICENSE_START_PATTERN = "|".join(license_catalog.LICENSE_START_PHRASES)
_HOLDER_PATTERN = rf"[^\n]*?(?=\n|\z|\b(?:{_LICENSE_START_PATTERN})\b)"
_NAMED_COPYRIGHT_PATTERN = (
    rf"copyright:?\h*(?:\(c\)|©|\d{{4}}|[<\[{{](?:year|yyyy)){_HOLDER_PATTERN}"
)
_COPYRIGHT_PATTERN = (
    rf"(?:{_NAMED_COPYRIGHT_PATTERN}|(?:\(c\)\h*\d{{4}}|©){_HOLDER_PATTERN})"
)
_RIGHTS_RESERVED_PATTERN = (
    rf"\n{_LINE_PREFIX_PATTERN}all rights reserved[^\p{{L}}\p{{N}}\n]*+(?=\n|\z)"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d\d?|[a-z])[.)]\h"
_LINE_NOISE_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}(?:{_RIGHTS_RESERVED_PATTERN})?|{_LIST_NUMBER_PATTERN})"
_PARAGRAPH_BREAK_PATTERN = "\n\n+"
_SCOPES = ("document", "paragraph", "line")


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog with one (``license_id``, ``text``) row per license variant."""
    schema = "array<struct<license_id: string, names: array<string>, wordings: array<string>>>"
    entries = spark.range(1).select(
        F.inline(
            F.from_json(F.lit(json.dumps(list(license_catalog.iter_entries()))), schema)
        )
    )

    def build_notices(name: Column) -> Column:
        return F.transform(
            F.lit(list(license_catalog.NOTICE_PREFIXES)),
            lambda prefix: F.concat_ws(" ", prefix, name),
        )

    texts = F.concat("wordings", F.flatten(F.transform("names", build_notices)))
    return entries.select("license_id", F.explode(texts).alias("text"))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory of ``<license_id>.txt`` files, such as the SPDX license list."""
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    return files_df.selectExpr(
        r"regexp_replace(_metadata.file_name, '\\.txt$', '') AS license_id",
        "value AS text",
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's key and the ``catalog`` licenses detected in it.

    ``licenses`` holds the sorted license IDs. ``matches`` pairs each ``license_id`` with every ``scope``
    at which it matched: document, passage, paragraph or line.

    Null or empty text has no licenses. Duplicate rows are deduplicated, and a null ID is treated like any
    other ID. A variant shared by several licenses matches all of them; catalog entries with no ID or no
    alphanumeric characters are ignored. Other columns are ignored, text is never truncated, and empty
    input returns no rows. The built-in catalog also covers long licenses, by digest only.
    """
    spark = docs.sparkSession
    license_parts = _hash_license_parts(
        load_builtin_licenses(spark) if catalog is None else catalog
    )
    if catalog is None:
        license_parts = license_parts.unionByName(_load_long_license_digests(spark))
    joined_df = skew_join(
        _hash_document_parts(docs), materialize(license_parts), ["digest"], "left"
    )
    is_passage = "n_parts > 1 AND scope = 'paragraph' AND n_parts < n_texts"
    joined_df = joined_df.where(f"scope = 'document' OR n_parts = 1 OR {is_passage}")

    # Paragraphs of the same passage share a start offset: document position minus position in the license.
    start = F.expr("IF(n_parts = 1, 0, text_no - part_no) AS start")
    scope = F.expr(f"IF({is_passage}, 'passage', scope) AS scope")
    candidates = joined_df.groupBy(
        *DOC_KEY_COLUMNS, "license_id", "wording", "n_parts", scope, start
    )
    candidates = candidates.agg(F.expr("size(collect_set(part_no)) AS n_found"))
    match = F.when(
        F.col("n_found") == F.col("n_parts"), F.struct("license_id", "scope")
    )
    doc_matches = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return doc_matches.select(
        *DOC_KEY_COLUMNS,
        F.array_distinct("matches.license_id").alias("licenses"),
        "matches",
    )


def normalize_lines(text: Column) -> Column:
    """Normalize each line to its canonical letters and digits, prefixed with a newline."""
    text = F.lower(F.concat(F.lit("\n"), F.coalesce(text, F.lit(""))))
    text = F.regexp_replace(
        F.regexp_replace(text, _LINE_NOISE_PATTERN, "\n"), _NAMED_COPYRIGHT_PATTERN, ""
    )
    text = F.replace(text, F.lit("&"), F.lit("and"))
    # Replace spellings before stripping whitespace so that a match cannot span two words.
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def _hash_document_parts(docs: DataFrame) -> DataFrame:
    """Hash each document and its paragraphs and lines, skipping any part that spans the whole document."""
    splits = (
        F.array("lines"),
        F.split("lines", _PARAGRAPH_BREAK_PATTERN),
        F.split("lines", "\n+"),
    )
    scopes = select_with_key(docs, _lines()).select(
        *DOC_KEY_COLUMNS, F.posexplode(F.array(*splits)).alias("level", "texts")
    )
    scopes = scopes.where("level = 0 OR size(texts) > 1")
    scope = F.get(F.lit(list(_SCOPES)), "level").alias("scope")
    scopes = scopes.select(
        *DOC_KEY_COLUMNS, scope, F.size("texts").alias("n_texts"), "texts"
    )
    parts = scopes.select(
        *DOC_KEY_COLUMNS,
        "scope",
        "n_texts",
        F.posexplode("texts").alias("text_no", "text"),
    )
    return parts.withColumn("digest", _hash_normalized_lines("text")).drop("text")


def _hash_license_parts(catalog: DataFrame) -> DataFrame:
    """Hash each license variant (``wording``) both as a single part and as one part per paragraph."""
    variants = catalog.select("license_id", _lines()).where(
        "license_id IS NOT NULL AND lines <> ''"
    )
    splits = F.explode(
        F.array(F.array("lines"), F.split("lines", _PARAGRAPH_BREAK_PATTERN))
    )
    variants = variants.select(
        "license_id",
        _hash_normalized_lines("lines").alias("wording"),
        splits.alias("parts"),
    )
    parts = variants.select(
        "*",
        F.size("parts").alias("n_parts"),
        F.posexplode("parts").alias("part_no", "part"),
    )
    return parts.select(
        "license_id",
        "wording",
        "n_parts",
        "part_no",
        _hash_normalized_lines("part").alias("digest"),
    ).distinct()


def _load_long_license_digests(spark: SparkSession) -> DataFrame:
    digest_map = F.from_json(
        F.lit(json.dumps(license_catalog.LICENSE_DIGESTS)), "map<string, string>"
    )
    digests = spark.range(1).select(F.explode(digest_map).alias("digest", "license_id"))
    return digests.selectExpr("*", "digest AS wording", "1 AS n_parts", "0 AS part_no")


def _lines() -> Column:
    return F.btrim(normalize_lines(F.col("text")), F.lit("\n")).alias("lines")


def _hash_normalized_lines(col_name: str) -> Column:
    return F.sha2(F.replace(col_name, F.lit("\n")), 256)
