"""Shard assignment using consistent hashing with bounded loads.

Each shard has many virtual nodes on a hash ring. A row's *home shard* owns the first node clockwise from
the hash of its key. If that shard is full, the row overflows clockwise to the next shard with capacity.
No shard exceeds its capacity, and adding a shard or a few rows reassigns few of the existing rows.

Rows are sorted and numbered once, so the rows in each arc of the ring form a contiguous *row range*.
Assignment operates on these ranges, whose count depends on the number of nodes rather than rows.
Everything runs as Spark expressions, and neither a shard nor a key has to fit in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantloom.functions.names import ColumnOrName, column
from grantloom.llm.documents import flatten_doc
from grantloom.llm.joins import skew_join
from grantloom.operators.ordering import number_rows
from grantloom.workspace import materialize

VIRTUAL_NODES = 256

_SECTOR_SIZE = 1 << 40
_MAX_SECTORS = 1 << 20


@dataclass(frozen=True)
class ConsistentHashRing:
    """A hash ring split into ``virtual_nodes`` equal sectors, each with one virtual node per shard.

    A node's position depends only on its shard, its sector and ``seed``, so adding shards does not move it.
    """

    n_shards: int
    virtual_nodes: int = VIRTUAL_NODES
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or not 1 <= self.virtual_nodes <= _MAX_SECTORS:
            raise ValueError(
                f"a ring needs a shard, and 1 to {_MAX_SECTORS} virtual nodes for each"
            )

    def point(self, key: Column) -> Column:
        """Hash a key to its position on the ring."""
        return F.pmod(
            F.xxhash64(F.lit(self.seed), key), F.lit(self.virtual_nodes * _SECTOR_SIZE)
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the ``shard``, ``sector`` and ``point`` of every virtual node."""
        nodes = spark.range(self.n_shards * self.virtual_nodes).selectExpr(
            f"int(id DIV {self.virtual_nodes}) AS shard",
            f"id % {self.virtual_nodes} AS sector",
        )
        offset = F.pmod(
            F.xxhash64(F.lit(self.seed), "shard", "sector"), F.lit(_SECTOR_SIZE)
        )
        return nodes.withColumn("point", F.col("sector") * _SECTOR_SIZE + offset)

    def cell(self, point: str) -> Column:
        """Return a point's cell, the equi-join key for matching points to arcs. There are as many cells as nodes."""
        return F.expr(f"{point} DIV {_SECTOR_SIZE // self.n_shards}")

    def arcs(self, nodes: DataFrame) -> DataFrame:
        """Split the ring into the arcs owned by ``nodes``, with one row per arc and overlapping ``cell``.

        An arc covers ``arc_start`` to ``arc_end`` inclusive. Points after the last node of a sector belong
        to the first node of the next sector, so every node is also replicated into the previous sector.
        """
        previous_sector = f"pmod(sector - 1, {self.virtual_nodes})"
        replicas = nodes.withColumns(
            {
                "sector": F.expr(previous_sector),
                "point": F.expr(
                    f"({previous_sector} + 1) * {_SECTOR_SIZE} + point % {_SECTOR_SIZE}"
                ),
            }
        )
        sector_window = Window.partitionBy("sector").orderBy("point", "shard")
        arc_bounds = {
            "arc_start": F.coalesce(
                F.lag("point").over(sector_window) + 1, F.col("sector") * _SECTOR_SIZE
            ),
            "arc_end": F.least("point", (F.col("sector") + 1) * _SECTOR_SIZE - 1),
        }
        arcs = (
            nodes.unionByName(replicas)
            .withColumns(arc_bounds)
            .where("arc_start <= arc_end")
            .drop("sector", "point")
        )
        return arcs.withColumn(
            "cell", F.explode(F.sequence(self.cell("arc_start"), self.cell("arc_end")))
        )


def assign_shards(
    rows: DataFrame,
    ring: ConsistentHashRing,
    key: ColumnOrName = "doc_id",
    *,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, ``slot`` (a contiguous, zero-based index within the shard) and ``home_shard``.

    Total capacity is ``1 + slack`` times the row count, so without slack, shard sizes differ by at most one.
    More slack keeps more rows in their home shard, so fewer are reassigned when the ring changes.

    Rows with the same ``key``, including null, form a group. Each shard takes its own groups before rows with
    unique keys, so a group is split only if groups alone exceed its home shard's capacity. Ties are broken by
    row content, so the result does not depend on partitioning. Duplicate rows each get a slot, text length
    has no effect, and empty input returns no rows. Existing columns with the three output names are
    overwritten. The input is scanned more than once, so pass a materialized DataFrame.
    """
    if slack < 0:
        raise ValueError("the slack must not be negative")
    nodes = ring.nodes(rows.sparkSession)
    points = rows.select(
        F.struct("*").alias("doc"), ring.point(column(key)).alias("point")
    )
    groups = (
        points.groupBy("point")
        .count()
        .where("count > 1")
        .select("point", F.lit(True).alias("in_group"))
    )
    points = skew_join(points, materialize(groups), ["point"], "left").fillna(
        {"in_group": False}
    )
    with_home_shard = skew_join(
        points.withColumn("cell", ring.cell("point")),
        materialize(ring.arcs(nodes)),
        ["cell"],
    )
    with_home_shard = with_home_shard.where(
        "point BETWEEN arc_start AND arc_end"
    ).selectExpr(
        "shard AS home_shard",
        "NOT in_group AS is_single",
        "arc_end AS arc",
        "point",
        "xxhash64(to_json(doc)) AS content",
        # Salt the sort key to spread identical rows across tasks. They are interchangeable, so the result is unaffected.
        "spark_partition_id() AS origin",
        "doc",
    )
    numbered = number_rows(with_home_shard, with_home_shard.columns[:-1], "number")

    row_ranges = numbered.groupBy("arc", "is_single").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    n_rows = numbered.count()
    assignments = _assign_row_groups(
        row_ranges.drop("is_single"), ring, nodes, n_rows + math.ceil(slack * n_rows)
    )
    sharded = skew_join(numbered, assignments, ["arc"]).where(
        "number >= first AND number < first + taken"
    )
    return flatten_doc(
        sharded,
        shard=F.col("shard"),
        slot=F.expr("slot + number - first"),
        home_shard=F.col("home_shard"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Rows are already clustered by home shard, so they are only sorted by slot within each file.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_row_groups(
    pending: DataFrame, ring: ConsistentHashRing, nodes: DataFrame, total_capacity: int
) -> DataFrame:
    """Assign row ranges to shards. Each result maps ``taken`` rows, starting at ``first``, to slots starting at ``slot``.

    Each iteration sends every pending range clockwise to the next shard with spare capacity. A shard accepts
    ranges in row number order and splits the one that overflows it. An iteration that leaves rows pending
    fills at least one shard, and usually half of those still available.
    """
    capacity = F.expr(
        f"{total_capacity // ring.n_shards}L + int(shard < {total_capacity % ring.n_shards})"
    )
    shard_window = Window.partitionBy("shard").orderBy("first")
    assignments = pending.limit(0).selectExpr(
        "arc", "first", "0 AS shard", "0L AS slot", "0L AS taken"
    )
    while not pending.isEmpty():
        shard_loads = assignments.groupBy("shard").agg(F.sum("taken").alias("load"))
        available_nodes = (
            nodes.join(shard_loads, "shard", "left")
            .fillna({"load": 0})
            .where(F.col("load") < capacity)
        )
        routed = materialize(
            pending.withColumn("cell", ring.cell("arc"))
            .join(ring.arcs(available_nodes), "cell")
            .where("arc BETWEEN arc_start AND arc_end")
            .withColumn(
                "slot", F.col("load") + F.sum("size").over(shard_window) - F.col("size")
            )
            .withColumn(
                "taken", F.least("size", F.greatest(capacity - F.col("slot"), F.lit(0)))
            )
            .select(*assignments.columns, "size")
        )
        assignments = assignments.unionByName(routed.where("taken > 0").drop("size"))
        pending = routed.where("taken < size").selectExpr(
            "arc", "first + taken AS first", "size - taken AS size"
        )
    return materialize(assignments)
