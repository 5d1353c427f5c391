"""Helpers for building small synthetic test corpora."""

import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

_COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc variant lines removed spans cut features margin prediction probability rawPrediction new old "
    "fingerprint n_rows copies size weight rank place lot worst site _rank _other_doc_id a.b"
).split()


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(_COLUMNS, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(_COLUMNS))
    ).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def words(seed, count, vocabulary=100_000):
    rng = random.Random(seed)
    return [_number_to_word(rng.randrange(vocabulary)) for _ in range(count)]


def generate_text(seed, count, vocabulary=100_000):
    return " ".join(words(seed, count, vocabulary))


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def spark_hash(type_codes, *values):
    """Hash values like Spark's xxhash64, given one type code per value: i (int), q (long) or s (string)."""
    state = 42
    for code, value in zip(type_codes, values):
        state = xxhash.xxh64_intdigest(
            value if code == "s" else struct.pack(f"<{code}", value), state
        )
    return state - (state >> 63 << 64)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _number_to_word(number):
    return "".join(
        "bdfgklmnps"[int(digit)] + "aeiou"[index % 5]
        for index, digit in enumerate(str(number))
    )
