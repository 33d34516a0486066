"""Apply allow and block rules to URLs with a sort-merge range join, so that neither table has to be small.

A host's key is its labels in reverse order, each followed by a dot: `org.example.www.`. The keys of a host and all of
its subdomains then form one interval, and any two such intervals are nested or disjoint. URLs and rules are sorted
together, and a single sweep tracks the open intervals on a stack.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    xxhash64,
)

from touchline.llm.texts import as_unicode, ascii_lower
from touchline.session import SHUFFLE_PARTITIONS_KEY

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 16


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match `pages` (page_id, url) to `rules` (verdict, host, path) and return (page_id, host, path, rule, verdict).

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased; the path continues
    up to `?` or `#`. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match (host plus path) takes precedence; ties go to the longer host, then to block. If no rule matches, `rule` is
    null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Every page yields one row,
    including duplicates and pages with a null id. A rule without a path matches every path; one without a host or a
    valid verdict is ignored. Other columns are ignored, and either table may be empty.

    A task keeps only the rules for the current URL's host and its parent domains in memory.
    """
    host, path = (
        regexp_extract(as_unicode("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    # Salt the key so that a skewed host can be split across ranges. Hosts never contain a slash.
    salted_key = concat(
        _host_key(col("host")), lit("/"), F.hex(xxhash64("page_id", "path"))
    )
    urls = parsed.withColumn("key", salted_key)

    valid = rules.filter(
        (col("host") != "")
        & ~col("host").contains("/")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    normalised = valid.select(
        "verdict",
        ascii_lower(as_unicode("host")).alias("host"),
        as_unicode("path").alias("path"),
    )
    intervals = normalised.distinct().withColumn("key", _host_key(col("host")))

    get_range_id = _build_range_partitioner(urls)
    interval_end = regexp_replace("key", r"\.\z", "/")
    bounds = intervals.withColumns(
        {"first": get_range_id(col("key")), "last": get_range_id(interval_end)}
    )
    replicated_rules = bounds.select(
        *intervals.columns, explode(sequence("first", "last")).alias("range")
    )
    merged = urls.withColumn("range", get_range_id(col("key"))).unionByName(
        replicated_rules, allowMissingColumns=True
    )

    def match_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_HostRules] = []
        for batch in batches:
            best_rules = []
            for key, host, path, verdict in zip(
                *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
            ):
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if verdict is None:
                    matching_rules = (
                        rule
                        for host_rules in reversed(stack)
                        for rule in host_rules.rules_for(path)
                    )
                    best_rules.append(
                        max(
                            matching_rules,
                            key=lambda rule: len(rule[0]),
                            default=(None, default),
                        )
                    )
                else:
                    if not stack or stack[-1].key != key:
                        stack.append(_HostRules(key, host))
                    stack[-1].add(path, verdict)
            result = batch.filter(batch["verdict"].is_null()).select(
                ["page_id", "host", "path"]
            )
            for index, name in enumerate(["rule", "verdict"]):
                result = result.append_column(
                    name, pa.array([rule[index] for rule in best_rules], pa.string())
                )
            yield result

    id_type = parsed.schema["page_id"].dataType.simpleString()
    sorted_df = merged.repartition("range").sortWithinPartitions("key")
    return sorted_df.mapInArrow(
        match_rules,
        f"page_id {id_type}, host string, path string, rule string, verdict string",
    )


@dataclass
class _HostRules:
    """A stack entry for the sweep: a host whose interval is open, and the verdict for each of its path prefixes."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def rules_for(self, path: str) -> list[tuple[str, str]]:
        prefixes = (path[:length] for length in self.path_lengths)
        return [
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        ]


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _build_range_partitioner(urls: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF that maps keys to balanced ranges. The sampled bounds affect only the plan, not the result."""
    num_ranges = min(
        2 * int(urls.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), _MAX_RANGES
    )
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(urls.count(), 1))
    sample = sorted(
        row.key for row in urls.sample(fraction, seed=0).select("key").collect()
    )
    bounds = np.array(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], object)

    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "right")
        )

    return arrow_udf(get_range_id, "long")
