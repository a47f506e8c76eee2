"""Shard rows using a weighted hash tree of regions, racks and shards (based on CRUSH: Weil et al., 2006).

Keys are routed down the tree by weighted rendezvous hashing. At each level, every child gets an exponential variate
from the hash of the key and its own name, with its weight as the rate, and the child with the smallest is selected.
Children therefore receive keys in proportion to their weights. Each variate is independent of the other children, so
reweighting moves keys only into or out of the reweighted subtrees, never between two others. The implementation uses
only Spark expressions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, product
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.expressions import bind
from tailgauge.operators.ordered import build_ordered_groups, running_count
from tailgauge.storage.scratch import materialize

LEVELS = ("region", "rack", "number")


class Shard(NamedTuple):
    """A leaf of the tree. A weight of 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and at least one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")

    @classmethod
    def regular(cls, regions: int, racks_per_region: int, shards_per_rack: int) -> Self:
        """Build a tree of equally weighted shards, numbered from 0."""
        locations = enumerate(
            product(range(regions), range(racks_per_region), range(shards_per_rack))
        )
        return cls(
            tuple(
                Shard(number, f"region-{region}", f"rack-{rack}")
                for number, (region, rack, _) in locations
            )
        )

    def with_shard(self, shard: Shard) -> Self:
        """Return a copy of the tree with `shard` added, replacing any shard with the same number."""
        return type(self)(
            (*(other for other in self.shards if other.number != shard.number), shard)
        )

    def grown(self, weight: float = 1.0) -> Self:
        """Return a copy of the tree with an extra shard in a new region, so keys move only to the new shard.

        Adding a shard to an existing rack raises the rack and region weights, which also moves keys to its neighbours.
        """
        existing_regions = {shard.region for shard in self.shards}
        region = next(
            name
            for index in count()
            if (name := f"region-{index}") not in existing_regions
        )
        return self.with_shard(
            Shard(
                max(shard.number for shard in self.shards) + 1, region, "rack-0", weight
            )
        )


def shard_for_key(key: Column, tree: ShardTree) -> Column:
    """Return a key's shard number, which depends only on its string value and the tree. Null is a valid key."""
    node_type = "struct<path: string, weight: double, number: int>"
    for _ in LEVELS:
        node_type = (
            f"struct<path: string, weight: double, children: array<{node_type}>>"
        )
    root = _build_subtree([shard for shard in tree.shards if shard.weight], path=())
    node = F.from_json(F.lit(json.dumps(root)), node_type)
    for _ in LEVELS:
        node = bind(
            node["children"],
            lambda children: _select_rendezvous_child(children, key.cast("string")),
        )
    return node["number"]


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, contiguous from 0 in a deterministic pseudo-random key order.

    Rows with equal or null keys share a shard and get consecutive slots in unspecified order. Each shard is numbered
    in slices across multiple tasks, even if it holds a single hot key. Other columns pass through unchanged;
    existing `shard` and `slot` columns are replaced. Empty input produces empty output.
    """
    payload = df.drop("shard", "slot")
    sharded = df.select(
        F.struct(*(df[f"`{name}`"] for name in payload.columns)).alias("row"),
        shard_for_key(F.col(key), tree).alias("shard"),
        F.xxhash64(F.col(key).cast("string")).alias("lot"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    groups = build_ordered_groups(
        materialize(sharded), ["shard"], ["lot", "key", "arrival"]
    )
    return (
        groups.with_columns(place=running_count())
        .rows()
        .select("row.*", "shard", F.expr("place - 1 AS slot"))
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the rows and their slots to a new directory as Parquet, partitioned by shard."""
    assign_shards(df, tree, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _build_subtree(shards: Sequence[Shard], path: tuple[str | int, ...]) -> dict:
    node = {
        "path": json.dumps(path),
        "weight": math.fsum(shard.weight for shard in shards),
    }
    if len(path) == len(LEVELS):
        return node | {"number": shards[0].number}
    child_shards: dict[str | int, list[Shard]] = {}
    for shard in shards:
        child_shards.setdefault(getattr(shard, LEVELS[len(path)]), []).append(shard)
    return node | {
        "children": [
            _build_subtree(child_shards[name], (*path, name))
            for name in sorted(child_shards)
        ]
    }


def _select_rendezvous_child(children: Column, key: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, child["path"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("wait"), index.alias("index")
        )

    return children[F.array_min(F.transform(children, score_child))["index"]]
