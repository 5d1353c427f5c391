"""Fuzzy matching within an edit distance of one, using symmetric deletion instead of pairwise comparison.

Two strings are one edit apart exactly when deleting a single character makes them equal:

* substitution: the character at the same position is deleted from both;
* insertion or deletion: deleting a character from the longer string gives the shorter one.

Known strings are indexed by deletion variant, and each new string probes the index with its own variants.
The cost is linear in the number of strings, however similar they are, and in their length: each
variant is a 127-bit polynomial rolling hash, computed from the previous one in constant time.

Spark estimates the variants to be no larger than their source strings, and would broadcast tens of
millions of them. Every join here therefore uses a sort-merge join hint, since that join can spill to disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.operators.joins import lookup
from grantloom.operators.ordering import number_rows
from grantloom.workspace import task_count

# A variant's slot is the 1-based position of the substituted character, or one of these sentinel values.
_WHOLE, _SHORTENED = 0, -1

# Rolling hash parameters: a Mersenne prime modulus and an arbitrary base below it.
_MODULUS = 2**127 - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F


def match_within_one_edit(new_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Fuzzy-match the distinct ``name`` values of two DataFrames on their non-null ``form``.

    For each row of ``new_df``, ``candidates`` counts the known names whose form differs by at most
    one insertion, deletion or substitution. ``closest`` is the candidate with the fewest ``edits``,
    with ties broken by ascending byte order.
    """
    # Use the rank as a surrogate key, so that each variant does not have to carry the full name.
    ranked = number_rows(known_df, ["name"], "rank")
    known_forms = ranked.groupBy("form").agg(
        F.count("*").alias("names"), F.min("rank").alias("least")
    )
    index = (
        _generate_deletion_variants(
            known_forms, own_slot=[_WHOLE], shortened_slot=_SHORTENED
        )
        .groupBy("variant", "slot")
        .agg(F.sum("names").alias("names"), F.min("least").alias("least"))
    )

    probes = _generate_deletion_variants(
        new_df.select("form").distinct(),
        own_slot=[_WHOLE, _SHORTENED],
        shortened_slot=_WHOLE,
    )
    is_exact_match = f"slot = {_WHOLE} AND deleted = 0"
    matches = (
        probes.join(index.hint("merge"), ["variant", "slot"])
        .groupBy("form_key")
        .agg(
            F.expr("sum(names) AS hits"),
            F.expr(f"sum(IF({is_exact_match}, names, 0)) AS same"),
            F.expr(
                f"min(struct(IF({is_exact_match}, 0, 1) AS edits, least AS rank)) AS best"
            ),
        )
        .select("form_key", "hits", "same", "best.*")
        .join(ranked.selectExpr("rank", "name AS closest").hint("merge"), "rank")
    )
    # An exact match also hits once per substitution position, so subtract those duplicate hits.
    keyed = new_df.selectExpr("*", f"{_hash_if_long('form')} AS form_key")
    return lookup(keyed, matches.hint("merge"), ["form_key"]).selectExpr(
        "name",
        "closest",
        "edits",
        "coalesce(hits - same * length(form), 0) AS candidates",
    )


def _generate_deletion_variants(
    forms: DataFrame, own_slot: list[int], shortened_slot: int
) -> DataFrame:
    """Emit each full form once per ``own_slot``, and each single-character deletion with its position as the slot.

    Each distinct deletion variant is also emitted under ``shortened_slot``. Deleting any character in
    a run of repeated characters gives the same string, so only the first of the run is used.
    """
    slots_expr = f"""CASE WHEN deleted = 0 THEN array({', '.join(map(str, own_slot))})
        WHEN starts_run THEN array(deleted, {shortened_slot}) ELSE array(deleted) END"""
    # Each form explodes into dozens of rows, so partitioning by input size would give too few partitions.
    # A plain ``inline`` implies a filter, which Spark would push down, hashing every input row a second time.
    return (
        forms.repartition(task_count(forms.sparkSession))
        .select(
            "*",
            F.expr(f"{_hash_if_long('form')} AS form_key"),
            _deletion_hashes(F.col("form")).alias("deletions"),
        )
        .selectExpr("* EXCEPT (form, deletions)", "inline_outer(deletions)")
        .selectExpr("*", f"explode({slots_expr}) AS slot")
    )


def _deletion_hashes(form: Column) -> Column:
    """Hash a string and each of its single-character deletions; ``deleted`` is the position, or 0 for the full string."""

    def iter_variant_hashes(text: str) -> Iterator[tuple[int, bytes, bool]]:
        codes = [ord(character) + 1 for character in text]
        full_hash = 0
        variant_hash = 0
        for code in reversed(codes):
            full_hash, variant_hash = (full_hash * _BASE + code) % _MODULUS, full_hash
        yield 0, full_hash.to_bytes(16), False
        if codes:
            yield 1, variant_hash.to_bytes(16), True
        # Rolling update: advancing the deletion by one position swaps the current character for the previous one.
        power = 1
        for position, (previous_code, code) in enumerate(zip(codes, codes[1:]), 2):
            variant_hash = (variant_hash + (previous_code - code) * power) % _MODULUS
            power = power * _BASE % _MODULUS
            yield position, variant_hash.to_bytes(16), code != previous_code

    @F.arrow_udf("array<struct<deleted: int, variant: binary, starts_run: boolean>>")
    def hash_variants(forms: pa.Array) -> pa.Array:
        variant_type = pa.struct(
            {"deleted": pa.int32(), "variant": pa.binary(), "starts_run": pa.bool_()}
        )
        return pa.array(
            [list(iter_variant_hashes(text)) for text in forms.to_pylist()],
            pa.list_(variant_type),
        )

    return hash_variants(form)


def _hash_if_long(text_expr: str) -> str:
    """Return a SQL expression that replaces a long string with its SHA-256 digest, to bound the shuffle key size."""
    return f"IF(octet_length({text_expr}) < 64, {text_expr}, sha2({text_expr}, 256))"
