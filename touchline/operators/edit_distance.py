"""Find pairs of names at edit distance 1 without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein, sort_array, split


def find_one_edit_pairs(
    df: DataFrame, name_col: str, within: Sequence[str] = (), swaps: bool = False
) -> DataFrame:
    """Return all pairs of rows that match on `within` and whose `name_col` values have edit distance exactly 1.

    `df` must be unique on `within` and `name_col`. The result has the `within` columns and the two rows as
    structs `A` and `B`, with A's name first in code point order. If `swaps` is set, transposing two adjacent
    characters also counts as one edit.

    The blocking keys for a name are all patterns formed by substituting or inserting one wildcard. Distinct
    names share a pattern if and only if they are one edit apart, so the self-join misses no pairs and its
    cost is proportional to its output. Patterns are hashed, so a final distance check filters out collisions.
    """
    length = f"char_length({name_col})"
    substitutions = f"transform(sequence(0, {length}), at -> xxhash64(at, left({name_col}, at) || substr({name_col}, at + 2)))"
    insertions = f"transform(sequence(0, {length}), at -> xxhash64(at, {name_col}))"
    patterns = f"array_union({substitutions}, {insertions})"
    name_a = col(f"A.{name_col}")
    name_b = col(f"B.{name_col}")
    is_one_edit = levenshtein(name_a, name_b, 1) == 1
    if swaps:
        sorted_pair = f"sort_array(array(substr({name_col}, at + 1, 1), substr({name_col}, at + 2, 1)))"
        transposition = f"xxhash64(-1 - at, left({name_col}, at), {sorted_pair}, substr({name_col}, at + 3))"
        patterns = f"array_union({patterns}, transform(sequence(0, {length}), at -> {transposition}))"
        is_anagram = sort_array(split(name_a, "")) == sort_array(split(name_b, ""))
        is_one_edit |= (levenshtein(name_a, name_b, 2) == 2) & is_anagram
    exploded = df.selectExpr(
        *within, "struct(*) AS A", f"explode({patterns}) AS Pattern"
    )
    return (
        exploded.hint("merge")
        .join(exploded.withColumnRenamed("A", "B"), [*within, "Pattern"])
        .filter((name_a < name_b) & is_one_edit)
        .drop("Pattern")
        .distinct()
    )
