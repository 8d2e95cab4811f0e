"""Sharding by consistent hashing with bounded loads, in built-in functions only.

Each shard has many virtual nodes on a ring. A key belongs to the first node at or after its own position,
and if that node's shard is full it goes on clockwise. See Mirrokni et al., "Consistent Hashing with
Bounded Loads" (2018).

All keys of the *arc* between two nodes walk the same way, so the walk needs only the number of keys per
arc. That table is as large as the ring, whatever the data. The rows themselves are shuffled once, by
ring position, to number them. The rows of a hot key are salted into *lanes*, which are numbered apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from salesloom.functions.names import column
from salesloom.llm.frames import pack_rows, literal_table, unpack_rows
from salesloom.workspace import broadcast_if_small, stage


class ShardRange(NamedTuple):
    """The keys of an `arc` from place `first` up to `end` go to `shard`, `hops` nodes further on."""

    arc: int
    first: int
    end: int
    shard: int
    first_slot: int
    hops: int


_SHARD_RANGE_SCHEMA = (
    "arc int, first long, end long, shard int, first_slot long, hops int"
)


@dataclass(frozen=True)
class HashRing:
    """`shards` with `virtual_nodes` each, on a ring of 2 ** `bits` positions.

    A shard may hold `slack` more than an even share; with none, the counts are at most one apart. One task
    sorts the rows of a position, so raise `bits` for more than some ten billion rows or hundreds of shards.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0
    bits: int = 16

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs at least one shard, one virtual node and a slack of 0 or more"
            )
        if not (
            1 <= self.bits <= 30 and self.shards * self.virtual_nodes <= 1 << self.bits
        ):
            raise ValueError(
                "bits must be at most 30 and give every virtual node a position"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """(position, shard) of every virtual node, clockwise. A shard's nodes do not depend on the other shards."""
        names = (
            (f"{shard}/{node}", shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        hashed = sorted(
            (hashlib.blake2b(name.encode(), digest_size=8).digest(), shard)
            for name, shard in names
        )
        return [
            (int.from_bytes(digest) >> (64 - self.bits), shard)
            for digest, shard in hashed
        ]

    def capacities(self, rows: int) -> list[int]:
        """The most rows that each shard takes."""
        if self.slack:
            return [math.ceil((1 + self.slack) * rows / self.shards)] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]

    def walk(self, keys_per_arc: Mapping[int, int]) -> Iterator[ShardRange]:
        """Seat all keys. Each tries its own node before any overflows, so a shard takes its own keys first."""
        owners = [shard for _, shard in self.nodes()]
        capacities = self.capacities(sum(keys_per_arc.values()))
        loads = [0] * self.shards
        waiting = dict(sorted(keys_per_arc.items()))
        for hops in range(len(owners)):
            for arc, keys in waiting.items():
                shard = owners[(arc + hops) % len(owners)]
                if seated := min(keys, capacities[shard] - loads[shard]):
                    first = keys_per_arc[arc] - keys
                    yield ShardRange(
                        arc, first, first + seated, shard, loads[shard], hops
                    )
                    loads[shard] += seated
                    waiting[arc] -= seated
            waiting = {arc: keys for arc, keys in waiting.items() if keys}


def _aggregate_ring_positions(rows: DataFrame, ring: HashRing) -> DataFrame:
    """Each occupied `position` and `lane` with its `arc`, its number of `keys` and the arc's keys `before` it."""
    size = 1 << ring.bits
    ends = [position for position, _ in ring.nodes()]
    neighbours = enumerate(pairwise([ends[-1] - size, *ends]))
    spans = [
        (arc, after + 1, last) for arc, (after, last) in neighbours if after < last
    ]
    arcs = literal_table(rows.sparkSession, spans, "arc int, first long, last long")
    arcs = arcs.selectExpr("arc", "explode(sequence(first, last)) AS step").withColumn(
        "position", pmod("step", size)
    )
    counted = (
        rows.groupBy("position", "lane")
        .agg(count("*").alias("keys"))
        .join(broadcast_if_small(arcs, size), "position")
    )
    before = F.sum("keys").over(
        Window.partitionBy("arc").orderBy("step", "lane")
    ) - col("keys")
    return counted.select("position", "lane", "arc", "keys", before.alias("before"))


def _salt_hot_positions(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Deal the rows of each `hot` position into its `lanes`, by the hash of their `content`."""
    lane = coalesce(pmod("content", "lanes"), lit(0))
    return rows.join(hot, "position", "left").withColumn("lane", lane).drop("lanes")


def assign_shards(
    frame: DataFrame,
    ring: HashRing,
    keys: Sequence[str] = ("doc_id",),
    lane_rows: int = 100_000,
) -> DataFrame:
    """Every row with its `shard`, its `slot` there, gapless from 0, and the `hops` it went past full shards.

    The result does not depend on the rows' order or partitioning, so retries agree. With one more shard or a
    few more rows, most keys stay where they are. Null is a key like any other. Rows that share their `keys`
    get neighbouring places, ordered by a hash of all their columns. Input columns named like the new ones
    are replaced. `frame` is read more than once, so it must not change in between.

    A position with more than `lane_rows` rows and over twice its share is hot, and many tasks number its
    rows. Only rows that are equal in every column then stay in one task.
    """
    key = struct(*map(column, keys))
    rows = pack_rows(
        frame,
        key=key,
        position=shiftrightunsigned(xxhash64(key), 64 - ring.bits),
        lane=lit(0),
    )
    rows = rows.withColumn("content", xxhash64(to_json("row")))
    positions = stage(_aggregate_ring_positions(rows, ring))
    keys_per_arc = dict(positions.groupBy("arc").sum("keys").collect())
    walked = list(ring.walk(keys_per_arc))
    runs = literal_table(frame.sparkSession, walked, _SHARD_RANGE_SCHEMA)

    # A lane takes at least twice an even share, so there are fewer than two lanes for each position of the ring.
    size = 1 << ring.bits
    lane_rows = max(lane_rows, 2 * sum(keys_per_arc.values()) // size + 1)
    hot = positions.select(
        "position", ceil(col("keys") / lane_rows).alias("lanes")
    ).where("lanes > 1")
    if not hot.isEmpty():
        rows = _salt_hot_positions(rows, broadcast_if_small(hot, size))
        positions = stage(_aggregate_ring_positions(rows, ring))

    in_lane = Window.partitionBy("position", "lane").orderBy("key", "content")
    numbered = rows.withColumn("number", row_number().over(in_lane))
    placed = numbered.join(
        broadcast_if_small(positions.drop("keys"), 2 * size), ["position", "lane"]
    )
    placed = placed.withColumn("place", expr("before + number - 1"))
    seated = placed.join(broadcast_if_small(runs, len(walked)), "arc").where(
        "first <= place AND place < end"
    )
    return unpack_rows(
        seated.withColumn("slot", expr("first_slot + place - first")),
        "shard",
        "slot",
        "hops",
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` to a new `folder`: a subfolder per shard, its parts in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
