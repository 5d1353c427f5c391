"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm.boilerplate import remove_boilerplate
from grantloom.llm.decontamination import flag_contaminated
from grantloom.llm.documents import words_digest
from grantloom.llm.filter_audit import audit_filters, flag_quality_failures
from grantloom.llm.licenses import scan_licenses
from grantloom.llm.mixing import assign_cyclic_weights, plan_mix
from grantloom.llm.pseudonyms import pseudonymize
from grantloom.llm.sharding import ConsistentHashRing, assign_shards
from grantloom.llm.simhash import find_near_duplicate_groups
from grantloom.llm.substrings import remove_repeated_passages
from grantloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from grantloom.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
FILTER_LETTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbolic",
    "E": "copied",
}
N_SHARDS = 40

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.grantloom.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"

_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default 64 MB batches are held off-heap in several copies. Batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_SIZE_CONF, "4m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table after applying :func:`configure_arrow_batch_size` to the session."""
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout split of ids, whose labels must not be used for training."""
    return F.expr("crc32(CAST(doc_id AS string)) % 5 = 0")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that are not held out."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched item and its coverage."""
    docs = read_documents(spark, data_dir)
    flagged = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "tiles"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document.

    The key is read from the session config :data:`PSEUDONYM_KEY_CONF`. If it is unset, a public demo key
    is used, so anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    docs = pseudonymize(read_documents(spark, data_dir), key.encode())
    return docs.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    docs = remove_boilerplate(read_documents(spark, data_dir))
    return docs.select(
        "doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licenses and license notices in every document."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", F.size("licenses").alias("n_licenses"), "licenses", "matches"
    )


def repeated_passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the remaining words."""
    docs = remove_repeated_passages(read_documents(spark, data_dir))
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        words_digest(F.col("text")).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents and lost labeled documents per source, for all 120 orderings of five filters.

    A null source is treated as an empty string. A document is good or toxic if any of its labels marks it as such.
    """
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    audit = audit_filters(
        flag_quality_failures(read_table(spark, data_dir, "documents")).join(
            labels, "doc_id", "left"
        ),
        {letter: F.col(flag) for letter, flag in FILTER_LETTERS.items()},
        F.coalesce("source", F.lit("")),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one, co-locating identical texts if they fit.

    A null text is treated as empty. A document's ``size`` is its text length in bytes plus 16 bytes of record overhead.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(
        materialize(docs), ConsistentHashRing(N_SHARDS), "text_hash"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )
