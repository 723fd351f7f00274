"""Detection of PII that a regex and a validation rule identify unambiguously. Every search runs in linear time."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from ``start`` to ``end`` (exclusive) that contains PII of the given ``kind``."""

    kind: str
    start: int
    end: int


PII_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def find_rule_based_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind.

    A match that fails validation is dropped without retrying a shorter one.
    """
    return [
        *_find_email_spans(text),
        *_find_valid_spans(
            "ip",
            _IP_PATTERN,
            text,
            lambda address: all(map(_is_octet, address.split("."))),
        ),
        *_find_valid_spans(
            "card",
            _CARD_PATTERN,
            text,
            lambda number: 16 <= len(extract_digits(number)) <= 19
            and passes_luhn(extract_digits(number)),
        ),
        *_find_valid_spans(
            "phone",
            _PHONE_PATTERN,
            text,
            lambda number: 8 <= len(extract_digits(number)) <= 15,
        ),
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(number: str) -> bool:
    """Return whether ``number`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email address spans. Anchoring on the @ sign avoids attempting a match at every character of a long word."""
    last_end = last_at_sign = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        search_start = max(last_end, last_at_sign)
        last_at_sign = domain.start()
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def _find_valid_spans(
    kind: str, pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return (len(significant_digits), significant_digits) <= (3, "255")
