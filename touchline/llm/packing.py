"""Pack documents into training sequences with little padding, splitting only those longer than one sequence.

Only the histogram of chunk lengths is collected to the driver. A cutting-stock solver turns it into patterns, each
specifying which lengths share a sequence. Chunks are ranked within each planned size, and the rank determines a
chunk's pattern and sequence.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import (
    to_binary_array,
    iter_chunk_slices,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from touchline.llm.columns import all_columns, unique_column_name
from touchline.llm.cutting_stock import plan_bins, quantize_sizes
from touchline.llm.numbering import add_row_number
from touchline.llm.texts import as_unicode
from touchline.llm.tokens import BatchEncoder
from touchline.sources.storage import materialize

SEQUENCE_TOKENS = 2048

_SLICE_BYTES = 12 * 2**20
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the result into chunks of at most `max_tokens` tokens.

    Returns (doc_id, start, length, doc_tokens, ids), where `ids` holds little-endian unsigned 32-bit integers.
    The tokenizer file is read on the driver. A null or empty text yields one chunk containing only `end_id`, and
    long texts are not truncated. Duplicate rows and rows with a null id are processed like any other document.
    Other columns are ignored. Empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in iter_chunk_slices(
                get_bytes_and_offsets(batch["text"])[1], _SLICE_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                doc_tokens = np.diff(offsets).astype(np.int64) + 1
                chunk_counts = -(-doc_tokens // max_tokens)
                doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
                starts = concat_ranges(0, chunk_counts) * max_tokens
                lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
                yield pa.record_batch(columns)

    texts = docs.select("doc_id", as_unicode("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, max_tokens: int = SEQUENCE_TOKENS, max_sizes: int = 512
) -> DataFrame:
    """Add `sequence_id` and `offset` to `chunks` (doc_id, start, length) of 1 to `max_tokens` tokens.

    Sequence ids and token positions within a sequence are both contiguous from 0. The linear program has at most
    `max_sizes` rows; if there are more distinct lengths, the rarer ones are rounded up slightly for planning.
    Chunks of the same size are assigned in hash order, and each duplicate gets its own position.
    Existing `sequence_id` and `offset` columns are replaced, and other columns are preserved. Empty input produces
    empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    key_col = unique_column_name(chunks, "piece")
    # Materialize so that the generated keys are stable and the planning below scans only the narrow columns.
    keyed = materialize(chunks.withColumn(key_col, monotonically_increasing_id()))
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}."
        )
    # Safe to broadcast: `sizes` has one row per length and `slots` a few per size, so neither grows with the corpus.
    sizes, slots = map(
        chunks.sparkSession.createDataFrame,
        _plan_packing(histogram, max_tokens, max_sizes),
    )

    hashed = keyed.select(
        key_col, "length", xxhash64("doc_id", "start", "length").alias("draw")
    )
    ranked = add_row_number(
        hashed.join(broadcast(sizes), "length"), "size", col("draw"), "rank", key_col
    )
    with_slot = ranked.join(broadcast(slots), "size").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    with_sequence_id = with_slot.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("length").over(sequence_window) - col("length")
    assignments = with_sequence_id.select(
        key_col, "sequence_id", offset.alias("offset")
    )
    return keyed.join(assignments.hint("shuffle_hash"), key_col).select(
        *all_columns(chunks), "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate the `ids` of packed chunks into (sequence_id, n_tokens, offsets, ids) rows.

    `offsets` holds the start of each chunk. A sequence is padded to `max_tokens` unless its length is a power of two,
    which is already a valid batch shape.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(ids, 4 * max_tokens, lit(pad_id.to_bytes(4, "little")))
    output_ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        output_ids.alias("ids"),
    )


def _plan_packing(
    histogram: dict[int, int], capacity: int, max_sizes: int
) -> tuple[pa.Table, pa.Table]:
    """Return the mapping from chunk length to planned size, and the slot table for those sizes."""
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    planned_sizes = quantize_sizes(lengths, counts, max_sizes)
    sizes, first_indices = np.unique(planned_sizes, return_index=True)
    bins = plan_bins(sizes, np.add.reduceat(counts, first_indices), capacity)
    return pa.table({"length": lengths, "size": planned_sizes}), _build_slots(
        bins, sizes
    )


def _build_slots(plan: list[tuple[np.ndarray, int]], sizes: np.ndarray) -> pa.Table:
    """Build one row per pattern and size, with its chunk rank range, chunks per sequence and first sequence id."""
    rows = []
    next_rank = np.zeros(len(sizes), np.int64)
    next_sequence = 0
    for pattern, num_sequences in plan:
        end_rank = next_rank + num_sequences * pattern
        for i in np.flatnonzero(pattern):
            rows.append(
                (sizes[i], next_rank[i], end_rank[i], pattern[i], next_sequence)
            )
        next_rank = end_rank
        next_sequence = next_sequence + num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
