"""Detect personal data (PII) by bootstrapping context patterns from identifiers with known formats.

The seeds are email addresses, IP addresses, card numbers and phone numbers, plus any identifiers supplied by the
caller. The words around each seed or candidate identifier are its patterns, and patterns and identifiers form a
bipartite graph over the whole corpus.
Confidence propagates through this graph (Agichtein and Gravano, 2000): a pattern is trusted if nearly all the
instances it extracts are accepted, and the instances extracted by a trusted pattern are accepted in turn.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.columns import all_columns, unique_column_name
from touchline.llm.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    extract_context_patterns,
    find_rule_based_spans,
)
from touchline.llm.texts import as_unicode, make_text_udf
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint, materialize

DISCOVERED_KIND = "identifier"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, instance: string, patterns: array<string>>>"
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds. At least one iteration always runs.

    A pattern's confidence is the total confidence of its distinct instances divided by (instance count + `doubt`),
    where `doubt` is a smoothing term. With the defaults, a pattern needs twelve seeds to accept one unknown token.
    An instance takes the confidence of its best pattern, so confidence decays with each hop from the seeds, which
    prevents semantic drift.
    """

    min_confidence: float = 0.8
    doubt: float = 2.0
    iterations: int = 3


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, spans) for each row of `docs` (doc_id, text). A span is (kind, start, end), in code points.

    Spans are ordered by start, then by kind: email, ip, card, phone, and `identifier` for discovered identifiers.
    A discovered identifier is tagged wherever it occurs, even without its pattern, but never overlapping a seed.
    `seeds` (instance) supplies additional identifiers to bootstrap from, such as known customer numbers. These are
    also tagged as `identifier`. The table can be any size; nulls, duplicates and entries that
    `find_candidate_spans` would not match are ignored.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows with a null id get
    the spans of their text, and duplicates don't increase confidence. Other columns are ignored. Empty input
    produces empty output.
    """
    return _with_spans(docs.select("doc_id", "text"), "spans", config, seeds).select(
        "doc_id", "spans"
    )


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each span from `find_personal_data` with a tag such as `<EMAIL>`, preserving all rows and columns.

    Overlapping spans are merged into one tag. Texts without spans, including nulls, are unchanged.
    """

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    spans_col = unique_column_name(docs, "spans")
    text_to_redact = when(size(spans_col) > 0, as_unicode("text"))
    text = coalesce(arrow_udf(redact, "string")(text_to_redact, spans_col), "text")
    return (
        _with_spans(docs, spans_col, config, seeds)
        .withColumn("text", text)
        .select(*all_columns(docs))
    )


def discover_identifiers(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return (instance, confidence) for accepted instances of unknown kind in `mentions` (kind, instance, patterns)."""
    occurrences = mentions.select(
        explode("patterns").alias("pattern"),
        "instance",
        col("kind").isNotNull().alias("seed"),
    )
    graph = checkpoint(
        occurrences.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    )
    pattern_counts = graph.groupBy("pattern").agg(
        count_if("seed").alias("seeds"), count("*").alias("instances")
    )
    can_reach_threshold = (
        col("instances") / (col("instances") + config.doubt) >= config.min_confidence
    )
    patterns = checkpoint(pattern_counts.filter(can_reach_threshold))
    candidate_edges = checkpoint(
        join_lookup(graph.filter("NOT seed"), patterns, ["pattern"])
    )

    def get_accepted_instances(edges: DataFrame) -> DataFrame:
        confidence = (col("seeds") + col("support")) / (col("instances") + config.doubt)
        trusted_edges = edges.filter(confidence >= config.min_confidence)
        return checkpoint(
            trusted_edges.groupBy("instance").agg(F.max(confidence).alias("confidence"))
        )

    # Decimal sums are exact, so task completion order can't change whether a pattern meets the threshold.
    support = (
        F.sum(col("confidence").cast("decimal(10, 9)")).cast("double").alias("support")
    )
    accepted = get_accepted_instances(candidate_edges.withColumn("support", lit(0)))
    for _ in range(0 if accepted.isEmpty() else config.iterations - 1):
        pattern_support = (
            join_lookup(candidate_edges, accepted, ["instance"])
            .groupBy("pattern")
            .agg(support)
        )
        accepted = get_accepted_instances(
            join_lookup(candidate_edges, checkpoint(pattern_support), ["pattern"])
        )
    return accepted


def _with_spans(
    docs: DataFrame, output_col: str, config: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    # The struct makes the join null-safe, and the hash distinguishes texts that share an id.
    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    key_col = unique_column_name(docs, "key")
    mentions_expr = make_text_udf(_extract_mentions, _MENTIONS_SCHEMA)(
        as_unicode("text")
    )
    extracted = docs.filter(col("text").rlike(PREFILTER_PATTERN)).select(
        join_key.alias(key_col), mentions_expr.alias("mentions")
    )
    mentions = materialize(
        extracted.select(key_col, inline_outer("mentions")).filter(
            col("start").isNotNull()
        )
    )
    if seeds is not None:
        mentions = _label_seed_mentions(mentions, seeds)

    discovered = discover_identifiers(mentions, config)
    discovered_mentions = join_lookup(
        mentions.filter(col("kind").isNull()), discovered, ["instance"], "left_semi"
    )
    labelled = mentions.filter(col("kind").isNotNull()).unionByName(
        discovered_mentions.withColumn("kind", lit(DISCOVERED_KIND))
    )

    kind_order = array_position(lit([*KINDS, DISCOVERED_KIND]), col("kind"))
    sortable_span = struct(
        "start", kind_order, struct("kind", "start", "end").alias("span")
    )
    doc_spans = checkpoint(
        labelled.groupBy(key_col).agg(
            sort_array(collect_set(sortable_span))["span"].alias(output_col)
        )
    )
    joined = join_lookup(
        docs.withColumn(key_col, join_key), doc_spans, [key_col], "left"
    )
    return joined.withColumn(
        output_col, coalesce(output_col, array().cast(_SPANS_SCHEMA))
    ).drop(key_col)


def _label_seed_mentions(mentions: DataFrame, seeds: DataFrame) -> DataFrame:
    seed_lookup = seeds.select(
        col("instance").cast("string"), lit(DISCOVERED_KIND).alias("listed_kind")
    ).distinct()
    joined = join_lookup(mentions, checkpoint(seed_lookup), ["instance"], "left")
    return materialize(
        joined.withColumn("kind", coalesce("kind", "listed_kind")).drop("listed_kind")
    )


def _extract_mentions(texts: pa.Array) -> pa.Array:
    def find_mentions(text: str) -> list[tuple]:
        spans = list(find_rule_based_spans(text))
        spans += [
            (start, end, None) for start, end in find_candidate_spans(text, spans)
        ]
        return [
            (
                start,
                end,
                kind,
                text[start:end],
                extract_context_patterns(text, start, end),
            )
            for start, end, kind in spans
        ]

    return pa.array(map(find_mentions, texts.to_pylist()), pa.list_(_MENTION_TYPE))


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
