"""Shard assignment using weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from a hash of the row's key and the child's
path, with a rate equal to its weight. The child with the lowest score is selected (CRUSH straw buckets; Weil et al.,
2006), so selection probability is proportional to weight. Changing one child's weight does not affect the other scores,
so rows never move between two subtrees whose weights are unchanged. All logic runs as Spark SQL expressions.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from touchline.llm.columns import unique_column_name
from touchline.llm.numbering import add_row_number

_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Shards added at the same time share a `generation`."""

    region: int
    rack: int
    number: int
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple:
        """The path from the root to this shard. Each generation of a region is scored as a separate node."""
        return (self.region, self.generation), self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. A rack's or region's weight is the sum of its shards' weights; weight 0 drains a shard."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number.")
        if not any(shard.weight > 0 for shard in self.shards) or any(
            shard.weight < 0 for shard in self.shards
        ):
            raise ValueError(
                "No weight may be negative, and one at least must be positive."
            )

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards. Regions, racks and shards are each numbered from 0."""
        shards_per_region = racks_per_region * shards_per_rack
        numbers = range(regions * shards_per_region)
        return cls(
            tuple(
                Shard(number // shards_per_region, number // shards_per_rack, number)
                for number in numbers
            )
        )

    def grown(self, region: int, rack: int, weight: float = 1.0) -> "ShardTree":
        """Return a copy with a new shard, which takes a proportional share of rows from every existing shard.

        No other rows move: the shard gets its own generation, so it adds a score for its region instead of changing
        the existing one.
        """
        number = 1 + max(shard.number for shard in self.shards)
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            (*self.shards, Shard(region, rack, number, weight, generation))
        )

    def reweighted(self, number: int, weight: float) -> "ShardTree":
        """Return a copy with one shard's weight updated, which also changes the weight of its rack and region."""
        shards = (
            replace(shard, weight=weight) if shard.number == number else shard
            for shard in self.shards
        )
        return ShardTree(tuple(shards))

    def place(self, key: Column) -> Column:
        """Return the (region, rack, shard) struct for a key. Only children of nodes on the selected path are scored."""
        shards = {shard.path: shard for shard in self.shards if shard.weight > 0}
        key_hash, selected_idx, parents = _key_hash(key), lit(0), [()]
        for depth in range(1, len(_LEVELS) + 1):
            weights = Counter()
            for path, shard in shards.items():
                weights[path[:depth]] += shard.weight
            children = {parent: [] for parent in parents}
            for index, (path, weight) in enumerate(weights.items()):
                children[path[:-1]].append(
                    f"struct({index} AS index, {_derive_seed(path)}L AS seed, {weight}D AS weight)"
                )
            level = expr(_sql_array(map(_sql_array, children.values())))
            selected_idx, parents = _rendezvous_hash(
                key_hash, get(level, selected_idx)
            ), list(weights)
        leaves = (
            f"struct({s.region} AS region, {s.rack} AS rack, {s.number} AS shard)"
            for s in shards.values()
        )
        return get(expr(_sql_array(leaves)), selected_idx)


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a contiguous zero-based row number per shard in pseudorandom order.

    The shard depends only on the key and the tree, so duplicate texts and large sources are distributed like any other
    rows. Rows with the same key, including null, share a shard and get adjacent slots. Existing columns with any of
    the four names are overwritten, and all others are preserved. Empty input produces empty output.
    """
    placement_col = unique_column_name(df, "place")
    with_placement = df.withColumn(placement_col, tree.place(col(key)))
    assigned = with_placement.withColumns(
        {level: col(placement_col)[level] for level in _LEVELS}
    ).drop(placement_col)
    return add_row_number(assigned, "shard", _key_hash(col(key)), "slot", key)


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by region, rack and shard."""
    assigned.sortWithinPartitions(*_LEVELS, "slot").write.partitionBy(*_LEVELS).parquet(
        output_dir
    )


def _rendezvous_hash(key_hash: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["seed"]), 11) + 1
        ) / float(2**53)
        return struct(
            (-log(uniform) / child["weight"]).alias("wait"),
            child["index"].alias("index"),
        )

    return array_min(transform(children, score_child))["index"]


def _key_hash(key: Column) -> Column:
    """Hash the key as a string so that widening its type does not change shard assignments."""
    return xxhash64(key.cast("string"))


def _derive_seed(path: tuple) -> int:
    return int.from_bytes(hashlib.sha256(repr(path).encode()).digest()[:7])


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
