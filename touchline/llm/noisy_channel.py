"""Noisy channel decoding of obfuscated spellings such as `h3ll0`, `h e l l o` or `heeeello`.

Each character of a token can decode to itself, to a lookalike letter, or to nothing (epsilon) if it is a filler or a
repeat. These candidates are the arcs of a lattice, each weighted by the channel cost of the obfuscation it implies.
The Viterbi algorithm finds the path that minimizes the channel costs plus the character model's surprisal. Lattices
are decoded in vectorized batches.
"""

import unicodedata

import numpy as np

from touchline.llm.arrays import (
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from touchline.llm.character_model import (
    BOUNDARY,
    HISTORY_BITS,
    SYMBOL_BITS,
    CharacterModel,
    encode_symbols,
)
from touchline.llm.texts import Kind, code_points, is_letter, classify_code_points

# Common leetspeak substitutions. An asterisk masks any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Greek and Cyrillic letters, mapped to the Latin letters they resemble inside a Latin word.
HOMOGLYPHS = dict(
    zip("αεικνορτυχавекмнорстухѕіј", "aeikvoptuxabekmhopctyxsij", strict=True)
)

# Channel costs, as negative log probabilities (natural log).
_LOOKALIKE_COST = 2.0
_LITERAL_DIGIT_COST = 5.0
_LITERAL_SYMBOL_COST = 2.5
_FILLER_COST = 3.0
_DOUBLED_LETTER_COST = 6.0
_ELONGATION_COST = 0.5
# When a token uses the same obfuscation repeatedly, the characters involved are rarely meant literally.
_BROKEN_SPACING_COST = 3.5
_BROKEN_LEETSPEAK_COST = 5.0

# Longer tokens are decoded in sections of this length to limit the number of Viterbi steps.
_SECTION_LENGTH = 256
# The lattice index and the history must fit in one 64-bit key, and each lattice has at least one character.
_MAX_BATCH_CHARACTERS = 2 ** (64 - HISTORY_BITS)

_EPSILON = -1
_STYLED_LETTERS_END = 0x1D800


def _get_lookalike_letters(character: str) -> str:
    """Return the letters a character may represent. Full-width, bold and other styled letters map to ASCII."""
    normalized = unicodedata.normalize("NFKC", character)
    if (
        normalized != character
        and character.isalpha()
        and normalized.isascii()
        and len(normalized) == 1
    ):
        return normalized.lower()
    return LOOKALIKES.get(character) or HOMOGLYPHS.get(character, "")


_LOOKALIKE_CODES, _LOOKALIKE_OFFSETS = code_points(
    [_get_lookalike_letters(chr(code)) for code in range(_STYLED_LETTERS_END + 1)]
)
_LOOKALIKE_COUNTS = np.diff(_LOOKALIKE_OFFSETS).astype(np.int8)


def detect_obfuscation(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: tokens that look obfuscated, and tokens with a doubled letter (possible obfuscation).

    Obfuscation means a lookalike, a filler between letters or a tripled letter. Tokens without letters are never
    flagged.
    """
    codes, offsets = code_points(tokens, "\n")
    is_alpha = is_letter(codes)
    is_doubled = is_alpha & ~run_start_mask(codes)
    word_counts = _count_per_segment(is_alpha & run_start_mask(is_alpha), offsets)
    suspect_counts = _count_per_segment(
        (_count_lookalikes(codes, offsets) > 0) | (is_doubled & np.roll(is_doubled, 1)),
        offsets,
    )
    return (word_counts > 1) | (
        (word_counts > 0) & (suspect_counts > 0)
    ), _count_per_segment(is_doubled, offsets) > 0


def decode(tokens: list[str], model: CharacterModel) -> list[str]:
    """Return the most likely decoding of each token. Tokens must be lowercase and contain no newlines."""
    codes, offsets = code_points(tokens, "\n")
    # Truncate runs of the same letter to three, since further repeats add nothing to the lattice.
    is_repeat = is_letter(codes) & ~run_start_mask(codes)
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2))
    codes = codes[keep_mask]
    offsets = lengths_to_offsets(keep_mask)[offsets]

    section_counts = -(-np.diff(offsets) // _SECTION_LENGTH)
    section_starts = np.repeat(
        offsets[:-1], section_counts
    ) + _SECTION_LENGTH * concat_ranges(0, section_counts)
    section_offsets = np.append(section_starts, len(codes))
    decoded = np.empty(len(codes), np.int64)
    for batch in iter_chunk_slices(section_offsets, _MAX_BATCH_CHARACTERS):
        start = section_offsets[batch.start]
        end = section_offsets[batch.stop]
        decoded[start:end] = _viterbi(
            codes[start:end],
            section_offsets[batch.start : batch.stop + 1] - start,
            model,
        )
    return (
        decoded[decoded != _EPSILON]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[:-1]
    )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_in_token(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` per token, and repeat that count for each of the token's characters."""
    return np.repeat(_count_per_segment(mask, offsets), np.diff(offsets))


def _count_lookalikes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the letters each character may represent. Fully Greek or Cyrillic words are not mapped to Latin."""
    counts = _LOOKALIKE_COUNTS.take(codes, mode="clip")
    in_homoglyph_range = (codes >= ord(min(HOMOGLYPHS))) & (
        codes <= ord(max(HOMOGLYPHS))
    )
    if in_homoglyph_range.any():
        counts[
            in_homoglyph_range
            & (_count_in_token((codes >= ord("a")) & (codes <= ord("z")), offsets) == 0)
        ] = 0
    # Substitute only the first asterisk in a run; substituting more would invent words.
    counts[(codes == ord("*")) & ~run_start_mask(codes)] = 0
    return counts


def _build_lattice(
    codes: np.ndarray, token_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lattice as the arc offsets per character, and the output code point and cost of each arc."""
    is_digit = classify_code_points(codes) == Kind.DIGIT
    is_alpha = is_letter(codes)
    in_token = codes != ord("\n")
    is_symbol = in_token & ~is_alpha & ~is_digit
    is_letter_like = (codes == ord("$")) | (codes == ord("@"))
    is_letter_like |= (codes == ord("!")) & np.roll(is_alpha | is_letter_like, -1)
    is_repeat = ~run_start_mask(codes) & in_token
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_recurring_symbol = (
        is_symbol & (codes == np.roll(codes, 2)) & np.roll(in_token, 1) & ~is_repeat
    )
    is_spacing = (
        is_recurring_symbol | np.roll(is_recurring_symbol, -2) | (codes == ord(" "))
    )
    is_substitute = is_digit | is_letter_like
    is_leetspeak = is_substitute & (
        _count_in_token(is_substitute & run_start_mask(is_substitute), token_offsets)
        > 1
    )

    lookalike_counts = _count_lookalikes(codes, token_offsets)
    is_deletable = is_repeat | is_symbol
    offsets = lengths_to_offsets(1 + lookalike_counts + is_deletable)
    arc_codes = np.full(offsets[-1], _EPSILON)
    arc_costs = np.full(offsets[-1], _LOOKALIKE_COST)
    literal_costs = (
        _LITERAL_DIGIT_COST * is_digit + _LITERAL_SYMBOL_COST * is_letter_like
    )
    arc_codes[offsets[:-1]] = codes
    arc_costs[offsets[:-1]] = (
        literal_costs
        + _BROKEN_SPACING_COST * is_spacing
        + _BROKEN_LEETSPEAK_COST * is_leetspeak
    )
    lookalike_indices = concat_ranges(
        _LOOKALIKE_OFFSETS.take(codes, mode="clip"), lookalike_counts
    )
    arc_codes[concat_ranges(offsets[:-1] + 1, lookalike_counts)] = _LOOKALIKE_CODES[
        lookalike_indices
    ]
    deletion_costs = np.select(
        [is_elongated, is_repeat, is_spacing & ~is_letter_like],
        [_ELONGATION_COST, _DOUBLED_LETTER_COST, 0],
        _FILLER_COST,
    )
    arc_costs[offsets[1:][is_deletable] - 1] = (
        deletion_costs + _BROKEN_LEETSPEAK_COST * (is_letter_like & ~is_repeat)
    )[is_deletable]
    return offsets, arc_codes, arc_costs


def _viterbi(
    codes: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return each character's decoded code point on the lowest-cost path. `offsets` delimits the lattices.

    A state is a (lattice, history) pair. Only the lowest-cost path into each state is extended.
    """
    arc_offsets, arc_codes, arc_costs = _build_lattice(codes, offsets)
    arc_symbols = encode_symbols(np.maximum(arc_codes, 0))
    lattice_ids = np.arange(len(offsets) - 1)
    histories = np.zeros(len(lattice_ids), np.uint64)
    costs = np.zeros(len(lattice_ids))
    active_states, trellis = lattice_ids, []

    for step in range(np.diff(offsets).max()):
        positions = offsets[lattice_ids[active_states]] + step
        arc_counts = arc_offsets[positions + 1] - arc_offsets[positions]
        backpointers = np.repeat(active_states, arc_counts)
        arcs = concat_ranges(arc_offsets[positions], arc_counts)
        lattice_ids = lattice_ids[backpointers]
        histories = histories[backpointers]
        positions = np.repeat(positions, arc_counts)
        output_codes = arc_codes[arcs]
        symbols = arc_symbols[arcs]

        ngrams = (histories << SYMBOL_BITS) | symbols
        is_epsilon = output_codes == _EPSILON
        costs = (
            costs[backpointers]
            + arc_costs[arcs]
            + np.where(is_epsilon | (ngrams == 0), 0, model.surprise(ngrams))
        )
        histories = np.where(
            is_epsilon,
            histories,
            (ngrams & (2**HISTORY_BITS - 1)) * (symbols != BOUNDARY),
        )

        best = _argmin_by_key(
            (lattice_ids.astype(np.uint64) << HISTORY_BITS) | histories, costs
        )
        lattice_ids = lattice_ids[best]
        histories = histories[best]
        costs = costs[best]
        positions = positions[best]
        at_end = positions + 1 == offsets[lattice_ids + 1]
        best_final_states = np.flatnonzero(at_end)[
            _argmin_by_key(lattice_ids[at_end], costs[at_end])
        ]
        trellis.append(
            (best_final_states, positions, output_codes[best], backpointers[best])
        )
        active_states = np.flatnonzero(~at_end)

    result = np.empty(len(codes), np.int64)
    states = np.empty(0, np.int64)
    for best_final_states, positions, output_codes, backpointers in reversed(trellis):
        states = np.concatenate([states, best_final_states])
        result[positions[states]] = output_codes[states]
        states = backpointers[states]
    return result


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's minimum cost, in ascending key order. Ties resolve to the first index."""
    order = np.argsort(keys, kind="stable")
    is_group_start = run_start_mask(keys[order])
    costs = costs[order]
    group_ids = np.cumsum(is_group_start) - 1
    min_indices = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_indices[run_start_mask(group_ids[min_indices])]]
