"""Exact substring deduplication across documents using a distributed suffix array.

Only suffixes that start with the same window need to be compared, so the suffix array is partitioned by each window's
anchor. Each partition is sorted with the difference-cover algorithm, and adjacent prefixes are then compared. The
result is exact: hashes only determine which partition sorts a suffix.

Documents are hash-partitioned into groups, and each group makes two requests to the buckets that own its anchors:

1. It sends four bytes per anchor to find out which anchors also occur in other groups. A window whose anchor is unique
   to one document cannot be a cross-document duplicate, so most suffixes are never shuffled.
2. It sends the text spans (`Stretches`) of the remaining anchors to find out which of their windows also occur in a
   document with a smaller id.

Spans are deduplicated within each group before the shuffle, which limits the cost of heavily duplicated text. An anchor
in a very common passage can still have any number of distinct spans; those are repartitioned by window to avoid skew.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from touchline.llm.arrays import (
    to_binary_array,
    iter_chunk_slices,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from touchline.llm.texts import as_bytes
from touchline.llm.windows import MAX_ID, Stretches
from touchline.operators.groups import cogroup_by_keys
from touchline.session import SHUFFLE_PARTITIONS_KEY

# Bit flags returned to a group for each anchor.
_ELSEWHERE, _HOT = 1, 2

_MAX_SPAN_WINDOWS = 255
# Each bucket is split into sub-partitions, which are sorted in batches sized to fit the CPU cache.
_PARTS_PER_BUCKET = 256
_SORT_BATCH_BYTES = 2**17
_GROUPS_PER_BUCKET = 2


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    group_bytes: int = 4 * 2**20,
    hot_stretches: int = 2048,
) -> DataFrame:
    """Return (doc_id, n_bytes, removed, kept) for each row of `docs` (doc_id, text), treating text as UTF-8 bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in the original text of a document
    with a smaller id. `removed` lists the maximal removed ranges as (start, end), and `kept` holds the remaining bytes;
    a range boundary may split a multi-byte character. Repeats within a single document are preserved.

    Null and empty texts have zero bytes, and long texts are not truncated. Rows with the same id are not deduplicated
    against each other, and a null id is treated as the largest. Other columns are ignored, and empty input produces
    empty output.

    The remaining parameters affect only the execution plan. A task needs about 30 times `group_bytes` of memory. An
    anchor collects at most `hot_stretches` spans plus one per group, so increase `group_bytes` as the corpus grows.
    """
    texts = docs.select("doc_id", as_bytes("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    num_groups = max(num_partitions, -(-total_bytes // group_bytes))
    job = _PassageDedupJob(
        min_bytes, max(num_partitions, num_groups // _GROUPS_PER_BUCKET), hot_stretches
    )

    doc_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )
    # Spark shuffles these rows once and reuses the shuffle output for all three passes.
    grouped = texts.select(
        pmod(doc_hash, lit(num_groups)).cast("int").alias("group"), "doc_id", "text"
    )
    address_schema = "group int, bucket int"

    anchors = _apply_grouped(
        "group",
        grouped,
        job.send_anchors,
        f"{address_schema}, anchors binary, variants binary",
    )
    flags = _apply_grouped(
        "bucket", anchors, job.match_anchors, f"{address_schema}, news binary"
    )
    span_schema = (
        f"{address_schema}, contents binary, counts binary, parts binary, owners binary"
    )
    spans = _apply_cogrouped(grouped, flags, job.send_stretches, span_schema)
    repeats = _apply_grouped(
        "bucket", spans, job.sort_suffixes, f"{address_schema}, seen binary"
    )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    result_schema = f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return _apply_cogrouped(
        grouped,
        flags.unionByName(repeats, allowMissingColumns=True),
        job.cut_documents,
        result_schema,
    )


def _apply_grouped(
    key: str, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Wrap in a lambda: Spark uses the parameter count to decide whether to pass the key, and would count `self` too.
    return df.groupBy(key).applyInArrow(lambda table: func(table), schema)


def _apply_cogrouped(
    grouped: DataFrame, responses: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    return cogroup_by_keys(grouped, responses, "group").applyInArrow(
        lambda left, right: func(left, right), schema
    )


@dataclass(frozen=True)
class _PassageDedupJob:
    """The five deduplication steps. A group's requests depend only on its documents, so they can be recomputed."""

    width: int
    buckets: int
    hot_stretches: int

    def send_anchors(self, docs: pa.Table) -> pa.Table:
        group = _DocumentGroup(docs, self.width)
        variant_counts = np.minimum(
            group.further_stretches(), np.iinfo(np.uint16).max
        ).astype(np.uint16)
        address, offsets = self._addresses(docs, group.anchors)
        # The bucket id stands in for the high bits. Hash collisions only cause some extra sorting.
        low_bits = to_binary_array(group.anchors.astype(np.uint32), offsets)
        return pa.table(
            address
            | {
                "anchors": low_bits,
                "variants": to_binary_array(variant_counts, offsets),
            }
        )

    def match_anchors(self, messages: pa.Table) -> pa.Table:
        anchors, offsets = _decode_payload(messages, "anchors", np.uint32)
        _, anchor_idx, group_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        variant_counts = np.bincount(
            anchor_idx, _decode_payload(messages, "variants", np.uint16)[0]
        )
        flags = (
            _ELSEWHERE * (group_counts > 1)
            + _HOT * (variant_counts > self.hot_stretches)
        ).astype(np.uint8)
        return messages.select(["group", "bucket"]).append_column(
            "news", to_binary_array(flags[anchor_idx], offsets)
        )

    def send_stretches(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        spans, _ = _select_spans_to_sort(
            *_DocumentGroup(docs, self.width).candidates(
                _decode_responses(responses, "news", np.uint8)
            )
        )
        address, offsets = self._addresses(docs, spans.anchors)
        contents, content_offsets = get_bytes_and_offsets(spans.contents())
        bucket_contents = to_binary_array(
            contents, content_offsets[offsets]
        ).to_pylist()
        payload = {
            # Shuffle compression only exploits repeated sequences, which are rare in these short text fragments.
            "contents": pa.array(
                map(zstandard.ZstdCompressor(level=1).compress, bucket_contents),
                pa.binary(),
            ),
            "counts": to_binary_array(spans.counts.astype(np.uint8), offsets),
            "parts": to_binary_array(
                (spans.anchors % _PARTS_PER_BUCKET).astype(np.uint8), offsets
            ),
            "owners": to_binary_array(spans.owners, offsets),
        }
        return pa.table(address | payload)

    def sort_suffixes(self, messages: pa.Table) -> pa.Table:
        counts, offsets = _decode_payload(messages, "counts", np.uint8)
        counts = counts.astype(np.int64)
        parts = _decode_payload(messages, "parts", np.uint8)[0]
        text = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                messages["contents"].to_pylist(),
            )
        )
        doc_ids, _ = _decode_payload(messages, "owners", np.int64)
        received = Stretches(
            text,
            self.width,
            lengths_to_offsets(counts + self.width - 1)[:-1],
            counts,
            parts,
            doc_ids,
        )
        distinct_spans, map_to_received = received.distinct()
        repeat_masks = to_binary_array(
            map_to_received(_find_repeats_by_part(distinct_spans)),
            lengths_to_offsets(counts)[offsets],
        )
        return messages.select(["group", "bucket"]).append_column("seen", repeat_masks)

    def cut_documents(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        group = _DocumentGroup(docs, self.width)
        candidates, hot_anchors = group.candidates(
            _decode_responses(responses, "news", np.uint8)
        )
        _, map_to_candidates = _select_spans_to_sort(candidates, hot_anchors)
        is_repeat = map_to_candidates(_decode_responses(responses, "seen", np.bool_))
        return group.without_windows(
            concat_ranges(candidates.starts, candidates.counts)[is_repeat]
        )

    def _addresses(
        self, docs: pa.Table, sorted_anchors: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return a (group, bucket) address per destination bucket, and the buckets' offsets into `sorted_anchors`."""
        buckets = (((sorted_anchors >> 32) * self.buckets) >> 32).astype(np.int32)
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        group = np.full(len(bucket_starts), docs["group"][0].as_py(), np.int32)
        return {"group": group, "bucket": buckets[bucket_starts]}, np.append(
            bucket_starts, len(buckets)
        )


class _DocumentGroup:
    """A group's documents, concatenated in a deterministic order regardless of input order."""

    def __init__(self, docs: pa.Table, width: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids, self.width = docs["doc_id"], width
        self.data, self.offsets = get_bytes_and_offsets(docs["text"].combine_chunks())
        doc_ids = self.ids.cast(pa.int64()).fill_null(MAX_ID).to_numpy()
        self.stretches = Stretches.by_anchor(
            self.data.tobytes(), self.offsets, doc_ids, width
        )
        self.anchors, self.anchor_of, self.uses = np.unique(
            self.stretches.anchors, return_inverse=True, return_counts=True
        )

    def further_stretches(self) -> np.ndarray:
        """Count the distinct spans of each anchor, excluding the first."""
        distinct_spans, _ = self.stretches[self.uses[self.anchor_of] > 1].distinct()
        span_counts = np.bincount(
            np.searchsorted(self.anchors, distinct_spans.anchors),
            minlength=len(self.anchors),
        )
        return np.maximum(span_counts - 1, 0)

    def candidates(self, flags: np.ndarray) -> tuple[Stretches, np.ndarray]:
        """Return the spans whose anchor is shared with another document in any group, and the hot anchors."""
        representative_ids = np.empty(len(self.anchors), np.int64)
        representative_ids[self.anchor_of] = self.stretches.owners
        is_shared = flags & _ELSEWHERE > 0
        is_shared[
            self.anchor_of[representative_ids[self.anchor_of] != self.stretches.owners]
        ] = True
        return (
            self.stretches[is_shared[self.anchor_of]].cut(_MAX_SPAN_WINDOWS),
            self.anchors[flags & _HOT > 0],
        )

    def without_windows(self, positions: np.ndarray) -> pa.Table:
        """Build the result table with the windows at `positions` removed. Positions must be in ascending order."""
        doc_idx = np.searchsorted(self.offsets, positions, "right") - 1
        is_start = run_start_mask(doc_idx)
        is_start[1:] |= np.diff(positions) > self.width
        starts = positions[is_start]
        ends = positions[np.roll(is_start, -1)] + self.width
        doc_idx = doc_idx[is_start]

        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(starts, self.offsets)
        removed_spans = to_struct_array(
            start=starts - self.offsets[doc_idx], end=ends - self.offsets[doc_idx]
        )
        columns = {
            "doc_id": self.ids,
            "n_bytes": np.diff(self.offsets),
            "removed": to_list_array(removed_spans, span_offsets),
            "kept": to_binary_array(
                self.data[keep_mask],
                self.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
        return pa.table(columns)


def _select_spans_to_sort(
    candidates: Stretches, hot_anchors: np.ndarray
) -> tuple[Stretches, Callable]:
    """Return the spans to send, sorted by anchor, and a function that maps the response back to `candidates`."""
    distinct_spans, expand_to_candidates = candidates.distinct()
    max_windows = np.where(
        np.isin(distinct_spans.anchors, hot_anchors), 1, distinct_spans.counts
    )
    spans, expand_to_distinct = distinct_spans.cut(max_windows).distinct()

    anchors = spans.anchors.copy()
    is_hot = np.isin(spans.anchors, hot_anchors)
    anchors[is_hot] = np.fromiter(
        map(xxhash.xxh64_intdigest, spans[is_hot].contents().to_pylist()), np.uint64
    )
    order = np.argsort(anchors, kind="stable")

    def map_to_candidates(is_repeat: np.ndarray) -> np.ndarray:
        unsorted = np.empty_like(is_repeat)
        unsorted[
            concat_ranges(lengths_to_offsets(spans.counts)[order], spans.counts[order])
        ] = is_repeat
        return expand_to_candidates(expand_to_distinct(unsorted))

    return replace(spans, anchors=anchors)[order], map_to_candidates


def _find_repeats_by_part(spans: Stretches) -> np.ndarray:
    """Compute `seen_before` in batches for a bucket's spans, whose anchors have been replaced by sub-partition ids."""
    window_offsets = lengths_to_offsets(spans.counts)
    is_repeat = np.empty(window_offsets[-1], bool)
    order = np.argsort(spans.anchors, kind="stable")
    part_offsets = np.append(
        np.flatnonzero(run_start_mask(spans.anchors[order])), len(order)
    )
    for batch in iter_chunk_slices(
        lengths_to_offsets(spans.counts[order] + spans.width - 1)[part_offsets],
        _SORT_BATCH_BYTES,
    ):
        span_idx = order[part_offsets[batch.start] : part_offsets[batch.stop]]
        is_repeat[concat_ranges(window_offsets[span_idx], spans.counts[span_idx])] = (
            spans[span_idx].seen_before()
        )
    return is_repeat


def _decode_payload(
    messages: pa.Table, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat `dtype` array and the offset of each message in it."""
    data, offsets = get_bytes_and_offsets(messages[column].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _decode_responses(responses: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Decode the bucket responses stored in `column`, in request order."""
    return _decode_payload(
        responses.filter(responses[column].is_valid()).sort_by("bucket"), column, dtype
    )[0]
