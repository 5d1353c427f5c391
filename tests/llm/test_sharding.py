import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from grantloom.llm import sharding
from grantloom.llm.queries import document_shards
from grantloom.llm.sharding import ConsistentHashRing, assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    spark_hash,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings

SECTOR_SIZE = 1 << 40


def brute_force_shard_assignments(keys, ring, total_capacity):
    """Insert keys one at a time, probing the ring clockwise, and return (key, shard, slot) for each."""
    nodes = sorted(
        (
            sector * SECTOR_SIZE
            + spark_hash("iiq", ring.seed, shard, sector) % SECTOR_SIZE,
            shard,
        )
        for shard in range(ring.n_shards)
        for sector in range(ring.virtual_nodes)
    )
    positions = {
        key: spark_hash("iq", ring.seed, key) % (ring.virtual_nodes * SECTOR_SIZE)
        for key in keys
    }

    def find_next_shard(key, allowed_shards):
        index = bisect_left(nodes, (positions[key], 0))
        while nodes[index % len(nodes)][1] not in allowed_shards:
            index += 1
        return nodes[index % len(nodes)][1]

    shards = range(ring.n_shards)
    key_counts = Counter(keys)
    capacities = [len(range(shard, total_capacity, ring.n_shards)) for shard in shards]
    loads = Counter()
    assignments = []
    pending = sorted(
        keys,
        key=lambda key: (
            find_next_shard(key, shards),
            key_counts[key] == 1,
            positions[key],
        ),
    )
    while pending:
        available_shards = {
            shard for shard in shards if loads[shard] < capacities[shard]
        }
        queue = pending
        pending = []
        for key in queue:
            shard = find_next_shard(key, available_shards)
            if loads[shard] == capacities[shard]:
                pending.append(key)
            else:
                assignments.append((key, shard, loads[shard]))
                loads[shard] += 1
    return assignments


def assert_balanced_and_gapless(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_query_matches_brute_force(spark, sample):
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample, "documents")
    }
    result_df = document_shards(spark, sample)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int,"
        "home_shard:int>"
    )
    rows = result_df.collect()
    assert_balanced_and_gapless(rows, 40)
    assert_same_rows(
        [(*row[:4], row.grown_shard) for row in rows],
        [
            (doc_id, len(content) + 16, zlib.crc32(content), "rows", None)
            for doc_id, content in contents.items()
        ],
    )
    keys = {
        doc_id: spark_hash("s", content.decode())
        for doc_id, content in contents.items()
    }
    expected = brute_force_shard_assignments(
        list(keys.values()), ConsistentHashRing(40), len(keys)
    )
    assert_same_rows(
        [(keys[row.doc_id], row.shard, row.slot) for row in rows], expected
    )


def test_query_colocates_duplicate_texts_without_python_udfs(
    spark, data_root, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(data_root / "sf0.1", "documents")
    }
    result_df = document_shards(spark, str(data_root / "sf0.1"))
    shards_by_text = defaultdict(set)
    for row in result_df.collect():
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert not re.search(
        "Python|InArrow|InPandas|ExistingRDD|NestedLoop|Cartesian",
        "".join([*plans, get_executed_plan(result_df)]),
    )


@pytest.mark.parametrize(
    ("ring", "slack"),
    [(ConsistentHashRing(7, 1, seed=3), 0.0), (ConsistentHashRing(9, 16), 0.25)],
)
def test_hot_key_overflows_clockwise(spark, without_broadcasts, ring, slack):
    keys = [5 if i % 3 == 0 else i for i in range(1000)]
    rows = assign_shards(documents(spark, [(key,) for key in keys]), ring, slack=slack)
    assert_same_rows(
        rows.select("doc_id", "shard", "slot"),
        brute_force_shard_assignments(keys, ring, int(1000 * (1 + slack))),
    )


def test_sorting_identical_rows_avoids_partition_skew(spark, monkeypatch):
    partition_sizes = []
    original_number_rows = sharding.number_rows

    def spy_number_rows(*args):
        numbered_df = original_number_rows(*args)
        partition_sizes.extend(
            row["count"]
            for row in numbered_df.groupBy(F.input_file_name()).count().collect()
        )
        return numbered_df

    monkeypatch.setattr(sharding, "number_rows", spy_number_rows)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = assign_shards(
            spark.range(0, 8000, 1, 16).selectExpr("int(id < 0) AS doc_id"),
            ConsistentHashRing(2),
        ).collect()
    assert_balanced_and_gapless(rows, 2)
    assert max(partition_sizes) <= 2000


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.06), (0.5, 0.03)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    docs = spark.range(40_000).toDF("doc_id")
    before, after = (
        dict(
            assign_shards(docs, ConsistentHashRing(n_shards), slack=slack)
            .select("doc_id", "shard")
            .collect()
        )
        for n_shards in (40, 41)
    )
    target_shards = [
        after[doc_id] for doc_id in before if before[doc_id] != after[doc_id]
    ]
    assert 0 < len(target_shards) <= most_moved * len(before)
    assert not slack or set(target_shards) == {40}


def test_edge_case_rows_round_trip_and_shards_ignore_input_partitioning(
    spark, tmp_path
):
    rows = [
        (None, None),
        (None, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, generate_text(1, 200_000)),
        (3, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'own' AS point", "'old' AS shard"
    )
    write_shards(assign_shards(docs, ConsistentHashRing(3)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_gapless(written_df.collect(), 3)
    assert_conflicting_columns_preserved(written_df.collect())
    assert_same_rows(
        written_df.select("doc_id", "text", "point"), [(*row, "own") for row in rows]
    )
    reassigned_df = assign_shards(
        documents(spark, rows[::-1], partitions=1), ConsistentHashRing(3)
    )
    assert_same_rows(
        written_df.select("doc_id", "shard", "slot"),
        reassigned_df.select("doc_id", "shard", "slot"),
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(
        documents(spark, [(doc_id, "a") for doc_id in range(count)]),
        ConsistentHashRing(40),
    ).collect()
    assert len(rows) == count
    assert_balanced_and_gapless(rows, 40)


def test_rejects_invalid_arguments(spark):
    for call in (
        lambda: ConsistentHashRing(0),
        lambda: ConsistentHashRing(1, 0),
        lambda: assign_shards(documents(spark, []), ConsistentHashRing(1), slack=-1),
    ):
        with pytest.raises(ValueError):
            call()
