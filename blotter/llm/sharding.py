"""Weighted hash sharding over a hierarchy of regions, racks and shards.

Each row is routed from the root to a leaf using CRUSH straw2 selection. At each level, every child
is scored by a hash of the row's key and the child's ID, scaled by its weight, and the highest score
is selected. A child's score is independent of its siblings, so a topology change only moves rows
into or out of the subtrees whose weights changed. See Weil et al., "CRUSH: Controlled, Scalable,
Decentralized Placement of Replicated Data", 2006.
"""

import itertools
import json
import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.functions.draws import random_below, random_long, uniform
from blotter.llm.frames import unique_column_name

_LEVELS = ("region", "rack", "shard")
_NUM_STRIPES = 2**15


class Shard(NamedTuple):
    """A leaf node of the shard tree. It receives rows in proportion to its weight."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. Rack numbers are unique per region; shard numbers are globally unique."""

    shards: tuple[Shard, ...]
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ConfigurationError(
                "weights must be finite and not negative, and not all zero"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ConfigurationError("every shard needs a number of its own")

    @classmethod
    def regular(
        cls, regions: int, racks: int, shards: int, seed: int = 0
    ) -> "ShardTree":
        """Build a tree of `regions` x `racks` x `shards` equal-weight shards, numbered from 0."""
        paths = itertools.product(range(regions), range(racks), range(shards))
        return cls(
            tuple(Shard(*path[:2], number) for number, path in enumerate(paths)), seed
        )

    def with_shard(self, shard: Shard) -> "ShardTree":
        """Return a tree with `shard` added or replaced by number. A weight of zero drains it."""
        others = (other for other in self.shards if other.number != shard.number)
        return ShardTree((*others, shard), self.seed)

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a tree with one more shard, without moving rows between existing shards.

        The shard is placed in a new region so that no existing subtree changes weight. Adding it
        to an existing rack would also move rows into its sibling shards.
        """
        region = max(shard.region for shard in self.shards) + 1
        number = max(shard.number for shard in self.shards) + 1
        return self.with_shard(Shard(region, 0, number, weight))

    def locate(self, key: Column | str) -> Column:
        """Return the shard number for `key`. All null keys map to the same shard."""
        node = F.lit(0)
        for level, children in zip(_LEVELS, self._levels(), strict=True):
            children_by_node = F.from_json(
                F.lit(json.dumps(children)),
                "array<array<struct<name:int,weight:double,node:int>>>",
            )
            node = self._longest_straw(children_by_node[node], level, key)
        return node

    def _longest_straw(self, children: Column, level: str, key: Column | str) -> Column:
        def score_child(child: Column) -> Column:
            score = (
                F.log1p(-uniform(self.seed, level, key, child["name"]))
                / child["weight"]
            )
            return F.struct(score.alias("straw"), child["node"].alias("node"))

        return F.array_max(F.transform(children, score_child))["node"]

    def _levels(self) -> list[list[list[dict]]]:
        """Return each level's nodes grouped by parent. `node` indexes the next level's list."""
        levels = []
        for depth in range(1, len(_LEVELS) + 1):
            weights = defaultdict(float)
            for shard in sorted(self.shards):
                if shard.weight:
                    weights[shard[:depth]] += shard.weight
            children_by_parent = defaultdict(list)
            for index, (path, weight) in enumerate(weights.items()):
                node = path[-1] if depth == len(_LEVELS) else index
                children_by_parent[path[:-1]].append(
                    {"name": path[-1], "weight": weight, "node": node}
                )
            levels.append(list(children_by_parent.values()))
        return levels


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous 0-based index in a seeded shuffle of its shard.

    To avoid sorting a whole shard in one task, shards are split into hash buckets (stripes). A
    first pass over the keys counts the rows per stripe, and each stripe's row numbers are offset by
    the cumulative count of the preceding stripes. Only these offsets are broadcast: about 32,768,
    or one per shard if there are more shards than that.

    The assignment depends only on the key. Rows with the same key, including null, get the same
    shard and consecutive slots. Existing `shard` and `slot` columns are overwritten, and empty
    input produces empty output.
    """
    stripe_col = unique_column_name("stripe", df)
    offset_col = unique_column_name("offset", df)
    stripes_per_shard = max(_NUM_STRIPES // len(tree.shards), 1)
    sharded_df = df.withColumns(
        {
            "shard": tree.locate(key),
            stripe_col: random_below(stripes_per_shard, tree.seed, "stripe", key),
        }
    ).withColumn(stripe_col, F.struct("shard", stripe_col))
    cumulative_window = Window.partitionBy(f"{stripe_col}.shard").orderBy(stripe_col)
    offsets_df = (
        sharded_df.groupBy(stripe_col)
        .count()
        .select(
            stripe_col,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(offset_col),
        )
    )
    stripe_window = Window.partitionBy(stripe_col).orderBy(
        random_long(tree.seed, "slot", key), key
    )
    return (
        sharded_df.join(F.broadcast(offsets_df), stripe_col, "left")
        .withColumn("slot", F.col(offset_col) + F.row_number().over(stripe_window) - 1)
        .drop(stripe_col, offset_col)
    )
