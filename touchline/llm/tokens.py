"""Batch tokenization from a `tokenizers` definition, encoding each distinct word only once per batch."""

import string
from array import array
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from touchline.llm.arrays import to_binary_array, get_bytes_and_offsets, to_list_array

_SPACE, _LETTER, _PUNCTUATION, _UNSURE, _OTHER = range(5)
# UTF-8 lead bytes of non-ASCII whitespace. Like control characters, they are treated as possible whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SENTENCE_MARKS = ".,;:!?)"

# Words made of Latin or Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, np.uint8)
    classes[[*range(ord(" ")), *_WHITESPACE_LEAD_BYTES]] = _UNSURE
    classes[ord(" ")] = _SPACE
    classes[list(string.ascii_letters.encode())] = _LETTER
    classes[list(_SENTENCE_MARKS.encode())] = _PUNCTUATION
    return classes


def _bytes_to_unicode() -> list[int]:
    """Build the byte-level BPE alphabet: visible bytes map to Latin-1, and the rest to code points starting at 256."""
    spare_codes = count(256)
    return [
        byte if chr(byte).isprintable() and chr(byte) != " " else next(spare_codes)
        for byte in range(256)
    ]


_BYTE_CLASSES = _byte_classes()
_BYTE_SPELLINGS = _bytes_to_unicode()


class BatchEncoder:
    """Produces the same token ids as `Tokenizer.encode` with special tokens, truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _splits_before_words(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text's ids."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            _mark_word_boundaries(data, text_offsets, is_boundary)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()

        distinct_segments = segments.dictionary.cast(pa.string())
        plain_mask = pc.and_(
            pc.match_substring_regex(distinct_segments, _PLAIN_WORD_PATTERN),
            self._by_word,
        )
        ids, id_offsets = array("I"), array("i", [0])
        for segment, is_plain in zip(
            distinct_segments.to_numpy(zero_copy_only=False),
            plain_mask.to_numpy(zero_copy_only=False),
        ):
            ids.extend(self._ids_of_word(segment) if is_plain else self._ids(segment))
            id_offsets.append(len(ids))
        encoded = to_list_array(np.array(ids, np.uint32), np.array(id_offsets)).take(
            segments.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of_word(self, word: str) -> list[int]:
        return [
            token.id
            for token in self._merge(
                word.encode().decode("latin-1").translate(_BYTE_SPELLINGS)
            )
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _mark_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Set `is_boundary` at spaces followed by non-whitespace in the same text, and at punctuation after a letter."""
    classes = _BYTE_CLASSES[data]
    before, after = classes[:-1], classes[1:]
    is_boundary[: len(before)] = (
        (before == _SPACE) & (after != _SPACE) & (after != _UNSURE)
    )
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (before == _LETTER) & (after == _PUNCTUATION)


def _splits_before_words(tokenizer: "tokenizers.Tokenizer") -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where tokens never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, tokenizers.models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            token.content.isalpha() or set(token.content) & set(f" {_SENTENCE_MARKS}")
            for token in added_tokens
        )
    )
