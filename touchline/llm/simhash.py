"""Near-duplicate grouping with SimHash fingerprints (Charikar, 2002), using an exact Hamming distance search.

If fingerprints are split into any r + 1 blocks of bits, two fingerprints within Hamming distance r must match on at
least one block. They are therefore only compared within buckets that share a block. Oversized buckets are split
recursively in the same way on the bits that still vary. Comparisons within a bucket are bit-sliced.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from touchline.llm.arrays import rebatch_by_group
from touchline.llm.bit_slices import BITS, to_bit_matrix, find_pairs_within_radius
from touchline.llm.columns import all_columns
from touchline.llm.links import SpanningForest, find_components
from touchline.llm.texts import as_bytes, make_text_udf
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEYS = ["mask", "shared_bits"]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A
    text with fewer than `shingle_words` words is a single shingle. Null texts and texts with no words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return make_text_udf(compute_fingerprints, "long")(as_bytes(text))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text); see `group_fingerprints`.

    Long texts are not truncated. Texts with no words all have fingerprint zero, so they form one group.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(checkpoint(fingerprints), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from `group_near_duplicates`, preserving all columns of `docs`.

    If several rows have that id, the one whose text sorts first is kept, with ties broken by a hash of all columns.
    Rows with a null id cannot be distinguished from each other, so they are all kept.
    """
    grouped = group_near_duplicates(docs, shingle_words, radius).filter(
        col("doc_id").isNotNull()
    )
    is_canonical = F.max(col("doc_id") == col("component_id"))
    id_stats = grouped.groupBy("doc_id").agg(
        is_canonical.alias("leads"), count("*").alias("rows")
    )
    duplicate_ids = checkpoint(id_stats.filter("NOT leads OR rows > 1"))
    deduplicated = join_lookup(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select(*all_columns(docs))
    repeated_canonical_ids = duplicate_ids.filter("leads").select("doc_id")
    if not repeated_canonical_ids.isEmpty():
        row = struct(*all_columns(docs))
        first_row = min_by(row, struct("text", xxhash64(row.cast("string")))).alias(
            "first"
        )
        tied_rows = join_lookup(docs, repeated_canonical_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("doc_id").agg(first_row).select("first.*")
        )
    return deduplicated


def group_fingerprints(
    df: DataFrame, radius: int = 3, bucket_rows: int = 4096
) -> DataFrame:
    """Add `component_id`, the smallest id in the row's connected component, to (doc_id, fingerprint).

    Fingerprints are connected if their Hamming distance is at most `radius`. The input is scanned more than once.
    Duplicate rows get the same result. A row with a null id creates no edges: it joins the component that contains its
    exact fingerprint, or gets a null component if there is none. `bucket_rows`, the maximum number of distinct
    fingerprints compared in one bucket, affects only the execution plan.
    """
    with_id = df.filter(col("doc_id").isNotNull())
    nodes = checkpoint(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    )
    buckets = reduce(
        DataFrame.unionByName,
        _bounded_buckets(nodes, radius, max(bucket_rows, 2**radius)),
    )
    sorted_buckets = buckets.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS
    )
    components = find_components(
        sorted_buckets.mapInArrow(
            partial(_find_edges, radius=radius), "node long, parent long"
        )
    )

    with_node = join_lookup(df, nodes, ["fingerprint"], "left")
    grouped = join_lookup(with_node, components, ["node"], "left")
    return grouped.select(
        "doc_id", "fingerprint", coalesce("component_id", "node").alias("component_id")
    )


def _bounded_buckets(
    nodes: DataFrame, radius: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield the entries of buckets within the size limit at each split level. A bucket's entries match on its mask."""

    def refine_masks(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [_split_masks(bits, radius) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    entries = _entries(nodes, lit(_split_masks(-1, radius)).cast("array<long>"))
    while True:
        bucket_stats = entries.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = checkpoint(bucket_stats.filter(col("rows") > bucket_rows))
        if oversized.isEmpty():
            yield entries
            return
        yield join_lookup(
            entries, oversized.select(*_BUCKET_KEYS), _BUCKET_KEYS, "left_anti"
        )
        splits = oversized.select(
            *_BUCKET_KEYS,
            arrow_udf(refine_masks, "array<long>")("varying").alias("masks")
        )
        entries = checkpoint(
            _entries(
                join_lookup(entries, splits, _BUCKET_KEYS), col("masks")
            ).distinct()
        )


def _entries(df: DataFrame, masks: Column) -> DataFrame:
    masked = df.select("node", "fingerprint", explode(masks).alias("mask"))
    return masked.withColumn("shared_bits", col("fingerprint").bitwiseAND(col("mask")))


def _split_masks(varying_bits: int, radius: int) -> list[int]:
    """Split the varying bits into `radius + 1` blocks and return a mask per block, each including all constant bits."""
    bits = [1 << position for position in range(BITS) if varying_bits >> position & 1]
    constant_mask = 2**BITS - 1 - sum(bits)
    masks = [
        constant_mask + sum(bits[block :: radius + 1]) for block in range(radius + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for entries, offsets in rebatch_by_group(batches, _BUCKET_KEYS):
        nodes = entries["node"].to_numpy()
        forest = SpanningForest(nodes)
        for left, right in find_pairs_within_radius(
            entries["fingerprint"].to_numpy().view(np.uint64), offsets, radius
        ):
            forest.link(left, right)
        parents = forest.smallest_ids()
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            parents < nodes
        )


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)
