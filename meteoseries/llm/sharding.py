"""Balanced sharding using consistent hashing with virtual nodes and bounded loads.

A key maps to the next virtual node clockwise from its hash. If that node's shard is full, subsequent
nodes are probed until one has capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).
All keys in an arc (the range between two adjacent nodes) share a probe sequence, so allocation needs
only one count per arc, and each row needs only its rank within its arc.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.llm.expressions import lower_bound
from meteoseries.operators.skew import Lookup
from meteoseries.session import materialize

# Bounds the data that is collected (one count per arc) and broadcast (a few rank ranges per arc).
MAX_RING_NODES = 1 << 18


class ShardAllocation(NamedTuple):
    """An assignment of `rows` keys in `arc`, starting at `first_rank`, to `shard`, starting at `first_slot`."""

    arc: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int


class ConsistentHashRing:
    """A hash ring of every shard's virtual nodes. Node positions are independent of the shard count."""

    def __init__(self, shards: int, virtual_nodes: int):
        if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_RING_NODES:
            raise ValueError(
                f"shards times virtual_nodes must be from 1 to {MAX_RING_NODES}"
            )
        nodes = sorted(
            (self._place(shard, node), shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self.shards = shards
        self.places, self.owners = zip(*nodes)

    @staticmethod
    def _place(shard: int, node: int) -> int:
        return int.from_bytes(
            blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
        )

    def arc_of(self, key_hash: Column) -> Column:
        """Return the index of the first node at or after `key_hash`, wrapping around the ring."""
        node_hashes = F.from_json(F.lit(json.dumps(self.places)), "array<long>")
        return lower_bound(node_hashes, lambda node_hash: node_hash < key_hash) % len(
            self.places
        )

    def capacities(self, counts_by_arc: Mapping[int, int], slack: float) -> list[int]:
        """Return shard capacities. Without slack they sum to the key count, and the busiest shards get the remainder."""
        total = sum(counts_by_arc.values())
        if slack:
            return [ceil((1 + slack) * total / self.shards)] * self.shards
        demand = Counter(dict.fromkeys(range(self.shards), 0))
        for arc, count in counts_by_arc.items():
            demand[self.owners[arc]] += count
        busiest_shards = {shard for shard, _ in demand.most_common(total % self.shards)}
        return [
            total // self.shards + (shard in busiest_shards)
            for shard in range(self.shards)
        ]

    def allot(
        self, counts_by_arc: Mapping[int, int], capacities: Sequence[int]
    ) -> list[ShardAllocation]:
        """Allocate keys by probing clockwise from all arcs in lockstep, splitting oversubscribed shards proportionally."""
        pending, loads, allocations = (
            dict(sorted(counts_by_arc.items())),
            [0] * self.shards,
            [],
        )
        for step in range(len(self.owners)):
            if not pending:
                break
            arcs_by_shard = defaultdict(list)
            for arc in pending:
                arcs_by_shard[self.owners[(arc + step) % len(self.owners)]].append(arc)
            for shard, arcs in arcs_by_shard.items():
                demand = sum(pending[arc] for arc in arcs)
                for arc in arcs:
                    n_assigned = min(
                        pending[arc],
                        ceil(
                            pending[arc] * (capacities[shard] - loads[shard]) / demand
                        ),
                    )
                    if n_assigned:
                        allocations.append(
                            ShardAllocation(
                                arc,
                                counts_by_arc[arc] - pending[arc],
                                n_assigned,
                                shard,
                                loads[shard],
                            )
                        )
                    demand -= pending[arc]
                    pending[arc] -= n_assigned
                    loads[shard] += n_assigned
            pending = {arc: count for arc, count in pending.items() if count}
        return allocations


def assign_shards(
    rows: DataFrame,
    shards: int,
    keys: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a `shard` column in [0, `shards`) and a `slot` column that numbers each shard's rows consecutively from 0.

    Without `slack`, shard row counts differ by at most one. With it, no shard exceeds the mean by
    more than that fraction, rounded up, and fewer rows are reassigned when rows or shards are added.

    Null keys are hashed like any other. Rows with duplicate keys start at the same ring position and
    overflow independently, ordered by a hash of their other values; identical rows each get their own
    slot. The result is therefore independent of row order. Existing `shard` or `slot` columns are replaced.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = ConsistentHashRing(shards, virtual_nodes)
    rows = rows.drop("shard", "slot")
    hashed_df = rows.select(
        F.struct("*").alias("row"), F.xxhash64(*keys).alias("place")
    )
    ranked_df, counts_by_arc = _rank_within_arcs(
        hashed_df.select("row", ring.arc_of(F.col("place")).alias("arc"))
    )
    allocations = ring.allot(counts_by_arc, ring.capacities(counts_by_arc, slack))
    schema = "arc int, first_rank long, rows long, shard int, first_slot long"
    offset = F.col("rank") - F.col("first_rank")
    return (
        ranked_df.join(
            F.broadcast(rows.sparkSession.createDataFrame(allocations, schema)), "arc"
        )
        .filter((offset >= 0) & (offset < F.col("rows")))
        .select("row.*", "shard", (F.col("first_slot") + offset).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory per shard, sorted by slot. Large shards are split across multiple tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rank_within_arcs(df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the rows with their `rank` within each arc, and the row count per arc.

    A window function would sort each arc in a single task. Instead, rows are sorted in range partitions (`stripe`),
    which can split an arc or even identical rows. Only one count per arc and partition is needed to offset the ranks.
    """
    sort_cols = "arc", "lot", "origin"
    keyed_df = df.withColumns(
        {
            "lot": F.xxhash64(F.col("row").cast("string")),
            "origin": F.spark_partition_id(),
        }
    )
    index_cols = F.spark_partition_id().alias(
        "stripe"
    ), F.monotonically_increasing_id().alias("position")
    sorted_df = materialize(
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("row", "arc", *index_cols)
    )

    stats_df = sorted_df.groupBy("arc", "stripe").agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    rank_offset = F.sum("size").over(
        Window.partitionBy("arc").orderBy("stripe")
    ) - F.col("size")
    offset_lookup = Lookup(
        stats_df.withColumn("before", rank_offset), ["arc", "stripe"]
    )
    ranked_df = offset_lookup.onto(sorted_df).select(
        "row", "arc", F.expr("before + position - first").alias("rank")
    )
    return ranked_df, dict(offset_lookup.rows.groupBy("arc").sum("size").collect())
