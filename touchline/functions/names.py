"""Team name normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

# Maps lowercase accented Latin letters to the ASCII base letter of their Unicode decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def normalize_name(column: str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(column)), " +", " ")


def fold_name(column: str) -> Column:
    """Lowercase a name, strip accents and punctuation, and separate its words with single spaces."""
    unaccented = translate(
        lower(column),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    stripped = regexp_replace(unaccented, r"[\p{M}.'’]", "")
    return trim(regexp_replace(stripped, r"[\p{P}\p{Z}\s]+", " "))
