"""Find and drop documents that overlap with benchmark items, to keep test data out of the training set.

The items' pattern tables are shipped to the tasks, so the documents are never shuffled. Items are processed in
chunks of bounded size, and each chunk requires one scan of the documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    octet_length,
    size,
    sort_array,
)

from touchline.llm.arrays import to_list_array, concat_ranges, to_struct_array
from touchline.llm.texts import as_bytes, make_text_udf
from touchline.llm.wu_manber import PatternTable, WordBatch
from touchline.sources.storage import materialize

WINDOW_WORDS = 10
# Maximum item text per chunk. A task holds one chunk's pattern tables, which take about 12 times as much memory.
ITEM_CHUNK_BYTES = 8 * 2**20

_SLICE_BYTES = 2 * 2**20
_ITEM_OVERHEAD_BYTES = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = ITEM_CHUNK_BYTES,
) -> DataFrame:
    """Match `docs` (doc_id, text) against `items` (item_id, text) and return (doc_id, n_words, hit_words, item_ids).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. `hit_words` holds the zero-based positions of
    the words covered by any matching window; `item_ids` lists the matched items, sorted as strings.

    In both tables, null and empty texts have no words and long texts are not truncated. Every row of `docs` gets its
    own result, including duplicates and null ids. Rows of `items` that share an id count as one item; an item with a
    null id contributes to `hit_words` but not to `item_ids`. Other columns are ignored, and either table may be empty.
    """
    empty_cols = array().cast("array<int>").alias("hit_words"), array().cast(
        "array<string>"
    ).alias("item_ids")
    result_df = docs.select("doc_id", "text", *empty_cols)
    for chunk_index, search_udf in enumerate(
        _iter_search_udfs(items, window_words, portion_bytes)
    ):
        searched_df = (materialize(result_df) if chunk_index else result_df).withColumn(
            "found", search_udf(as_bytes("text"))
        )
        merged_cols = [
            sort_array(array_union(name, f"found.{name}")).alias(name)
            for name in ("hit_words", "item_ids")
        ]
        result_df = searched_df.select("doc_id", "text", "found.n_words", *merged_cols)
    return result_df.drop("text")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = ITEM_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no match, keeping all columns."""
    for chunk_index, search_udf in enumerate(
        _iter_search_udfs(items, window_words, portion_bytes)
    ):
        docs = (materialize(docs) if chunk_index else docs).filter(
            size(search_udf(as_bytes("text"))["hit_words"]) == 0
        )
    return docs


def _iter_search_udfs(
    items: DataFrame, window_words: int, portion_bytes: int
) -> Iterator[Callable[[Column], Column]]:
    """Yield a search UDF per chunk of items, and always at least one. The driver fetches one chunk at a time."""
    texts_df = items.select(
        col("item_id").cast("string"), as_bytes("text").alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    chunk, chunk_bytes = [], 0
    for item in texts_df.repartition(
        1 + total_bytes // portion_bytes
    ).toLocalIterator():
        item_bytes = len(item.text) + _ITEM_OVERHEAD_BYTES
        if chunk and chunk_bytes + item_bytes > portion_bytes:
            yield _make_search_udf(chunk, window_words)
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    yield _make_search_udf(chunk, window_words)


def _make_search_udf(items: list[Row], window_words: int) -> Callable[[Column], Column]:
    item_ids = [item.item_id for item in items]
    item_words = WordBatch([item.text for item in items])
    word_counts = np.diff(item_words.firsts)
    window_lengths = np.minimum(word_counts, window_words)
    # Build separate tables per window length; otherwise one short item would reduce the Wu-Manber shifts for all items.
    tables = []
    for length in np.unique(window_lengths[window_lengths > 0]).tolist():
        length_mask = window_lengths == length
        window_starts = concat_ranges(
            item_words.firsts[:-1][length_mask], word_counts[length_mask] - length + 1
        )
        tables.append(PatternTable(item_words, window_starts, length))

    def search_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts.to_pylist())
        word_to_text = np.repeat(np.arange(len(texts)), np.diff(words.firsts))
        is_hit = np.zeros(len(words), bool)
        matched_items = [set() for _ in range(len(texts))]
        for table in tables:
            for start, item_indices in table.occurrences(words):
                is_hit[start : start + table.length] = True
                matched_items[word_to_text[start]].update(item_indices)
        hit_indices = np.flatnonzero(is_hit)
        positions = (hit_indices - words.firsts[word_to_text[hit_indices]]).astype(
            np.int32
        )
        matched_ids = [
            [item_ids[item] for item in matches if item_ids[item] is not None]
            for matches in matched_items
        ]
        return to_struct_array(
            n_words=np.diff(words.firsts),
            hit_words=to_list_array(
                positions, np.searchsorted(hit_indices, words.firsts)
            ),
            item_ids=pa.array(matched_ids, pa.list_(pa.string())),
        )

    return make_text_udf(
        search_batch,
        "n_words long, hit_words array<int>, item_ids array<string>",
        _SLICE_BYTES,
    )
