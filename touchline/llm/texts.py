"""Helpers for running NumPy code over a text column in size-limited slices and for working with code point arrays."""

import string
import unicodedata
from collections.abc import Callable
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, translate

from touchline.llm.arrays import (
    iter_chunk_slices,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18


class Kind(IntEnum):
    """Character classes. Caseless letters and combining marks are treated as lowercase."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    STOP = 4
    COMMA = 5
    SYMBOL = 6


def _classify_character(character: str) -> Kind:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return Kind.UPPER if category == "Lu" else Kind.LOWER
    if category[0] == "N":
        return Kind.DIGIT
    if character.isspace():
        return Kind.SPACE
    if character in ".?。":
        return Kind.STOP
    return Kind.COMMA if character in ",;:、，" else Kind.SYMBOL


# Almost all characters at or above this code point are ideographs.
_RARE_IDEOGRAPHS_START = 0x20000
_KINDS = np.array(
    [_classify_character(chr(code)) for code in range(_RARE_IDEOGRAPHS_START + 1)],
    np.uint8,
)


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the `Kind` of each code point."""
    return _KINDS.take(codes, mode="clip")


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters."""
    return classify_code_points(codes) <= Kind.UPPER.value


def code_points(
    texts: list[str], terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each followed by `terminator`, and the offset of each text."""
    codes = np.frombuffer(terminator.join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + len(terminator)
    )


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each range of code points. Ranges must be non-empty."""
    lengths = ends - starts
    positions = concat_ranges(0, lengths)
    char_hashes = mix64(
        codes[positions + np.repeat(starts, lengths)] + (positions << 21)
    )
    return np.add.reduceat(char_hashes, lengths_to_offsets(lengths)[:-1])


def as_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def as_unicode(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to slices of whole texts. Texts must not be null.

    Each slice holds at most `slice_bytes` or a single larger text, so memory use is independent of Spark's batch size.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk])
                for chunk in iter_chunk_slices(
                    get_bytes_and_offsets(texts)[1], slice_bytes
                )
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
