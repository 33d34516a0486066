"""Detect personal identifiers (PII) in a text and extract their context patterns. Every scan runs in linear time."""

import re
import string
from collections.abc import Iterable, Iterator

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every identifier contains a digit or an at sign, and is bounded by whitespace or the delimiters below.
PREFILTER_PATTERN = "[0-9@]"
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)
_TOKEN_CHARACTER = r"""[^\s"'<>()\[\]{},;:=]"""
_TOKEN_PART = re.compile(f"{_TOKEN_CHARACTER}*+")
# A number may span several digit groups, as in `020 7946 0958` or `(555) 010-9999`.
_NEXT_DIGIT_GROUP = re.compile(
    rf"(?<=[0-9])\)? [0-9](?:[./-]?[0-9])*+(?!{_TOKEN_CHARACTER}*?[\w@])"
)
_MIN_TOKEN_LENGTH = 6

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 48
_NUMBER = re.compile("[0-9]+")


def find_rule_based_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, kind) for identifiers recognised by their format. Spans of different kinds may overlap.

    For each kind, find the leftmost non-overlapping matches and drop those that fail validation.
    """
    for start, end in _find_email_spans(text):
        yield start, end, "email"
    rules = {
        "ip": (_IP_ADDRESS, _is_ip),
        "card": (_CARD_NUMBER, _is_card),
        "phone": (_PHONE_NUMBER, _is_phone),
    }
    for kind, (pattern, is_valid) in rules.items():
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_candidate_spans(
    text: str, known_spans: Iterable[tuple[int, int, str]] = ()
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for candidate identifiers: tokens of at least six characters with a digit or an at sign.

    A number written in digit groups is one token, including any parentheses around its first group.
    Candidates never overlap `known_spans`.
    """
    known_mask = bytearray(len(text))
    for start, end, _ in known_spans:
        known_mask[start:end] = b"\1" * (end - start)

    reversed_text, position = text[::-1], 0
    while prefilter_match := _PREFILTER_REGEX.search(text, position):
        start = (
            len(text)
            - _TOKEN_PART.match(
                reversed_text, len(text) - prefilter_match.start()
            ).end()
        )
        position = first_group_end = _TOKEN_PART.match(
            text, prefilter_match.start()
        ).end()
        if 1 in known_mask[start:position]:
            continue
        while (
            group := _NEXT_DIGIT_GROUP.match(text, position)
        ) and 1 not in known_mask[position : group.end()]:
            position = group.end()
        if (
            position > first_group_end
            and text[first_group_end] == ")"
            and text.endswith("(", 0, start)
        ):
            start -= 1
        length = len(text[start:position].rstrip(string.punctuation))
        if length >= _MIN_TOKEN_LENGTH and start + length > prefilter_match.start():
            yield start, start + length


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span: two tokens before it, one on each side, and two after it.

    A token is a word or punctuation mark on the same line, lowercased and with numbers normalised to 0.
    Patterns that contain no word are dropped.
    """
    before = _tokenize_context(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    )
    after = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0])
    patterns = (
        [*before[-2:], "<>"],
        [*before[-1:], "<>", *after[:1]],
        ["<>", *after[:2]],
    )
    return [
        " ".join(pattern)
        for pattern in patterns
        if len(pattern) == 3 and any(map(str.isalpha, pattern))
    ]


def _tokenize_context(context: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_NUMBER.sub("0", context.lower()))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first. Starting from the local part would be quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
