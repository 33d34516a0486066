"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from touchline.llm.texts import as_unicode


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (text, label) for up to `max_examples` rows of `labels` (doc_id, label), sampled by a hash of the id.

    The limit allows the labels to be broadcast, so no text is shuffled. Labels other than 0 and 1, null ids and ids
    with conflicting labels are ignored. Duplicate labels count once.
    """
    valid_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled_df = consistent_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return examples_df.select(
        as_unicode("text").alias("text"), col("label").cast("int")
    )
