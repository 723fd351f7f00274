"""Candidate span generation and span-level feature extraction for PII detection."""

import bisect
import re
import string
from collections.abc import Iterable, Iterator, Sequence

from wardlens.llm.identifiers import Span, extract_digits, passes_luhn
from wardlens.llm.semi_crf import Segment

# Maximum entity length in tokens (alphanumeric runs).
MAX_TOKENS = 8

_TOKEN = re.compile(r"[^\W_]+")
_RUN = re.compile(r"(.)\1+")
SHAPE_TRANSLATION = str.maketrans(
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "9" * 10 + "A" * 26 + "a" * 26,
)
_ENTITY_PATTERN = re.compile(
    r"(?P<address>[\w.+-]+(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-zA-Z]+)+)"
    r"|(?P<date>(?:19|20)\d\d([-/.])\d\d?\3\d\d?(?: .*)?|\d\d?([-/.])\d\d?\4(?:19|20)\d\d(?: .*)?)"
    r"|(?P<colons>[0-9a-fA-F]{3,4}(?:::?[0-9a-fA-F]{1,4}){2,7})"
    r"|(?P<hexadecimal>[0-9a-fA-F]{20,})"
)
_MAX_ENTITY_LENGTH = 256
MAX_SHAPE_LENGTH = 40


def generate_candidate_spans(
    line: str,
    excluded_spans: Sequence[Span] = (),
    token_ranges: Iterable[Sequence[int]] | None = None,
) -> Iterator[tuple[int, int, Segment]]:
    """Yield ``(start, end, segment)`` for each run of up to ``MAX_TOKENS`` tokens not overlapping ``excluded_spans``.

    If ``token_ranges`` is given, only those ``(first, stop)`` ranges are considered.
    """
    tokens = list(_TOKEN.finditer(line))
    starts = [token.start() for token in tokens]
    ends = [token.end() for token in tokens]
    excluded_tokens = {
        i
        for span in excluded_spans
        for i in range(
            bisect.bisect(ends, span.start), bisect.bisect_left(starts, span.end)
        )
    }
    words = [token[0] for token in tokens] + ["", ""]
    classes = [classify_word(word) for word in words]
    gaps = [line[end:start] for end, start in zip([0, *ends], [*starts, len(line)])]
    if token_ranges is None:
        sizes = range(1, MAX_TOKENS + 1)
        token_ranges = (
            (i, i + size)
            for i in range(len(tokens))
            for size in sizes
            if i + size <= len(tokens)
        )
    for first, stop in token_ranges:
        if excluded_tokens.isdisjoint(range(first, stop)):
            in_parens = (
                gaps[first].endswith("(")
                and first + 1 < stop
                and gaps[first + 1].startswith(")")
            )
            start, end = (
                starts[first] - (in_parens or gaps[first].endswith("+")),
                ends[stop - 1],
            )
            yield start, end, Segment(
                first,
                stop,
                _extract_features(line[start:end], words, classes, gaps, first, stop),
            )


def _extract_features(
    span: str,
    words: list[str],
    classes: list[str],
    gaps: list[str],
    first: int,
    stop: int,
) -> tuple:
    """Return a span's features. Keep in sync with ``span_bounds``, which bounds the weight of each feature."""
    class_names = "".join(sorted(set(classes[first:stop])))
    digits = extract_digits(span)
    shape = span[:MAX_SHAPE_LENGTH].translate(SHAPE_TRANSLATION)
    if class_names != "9":
        shape = _RUN.sub(r"\1", shape)
    entity_match = len(span) <= _MAX_ENTITY_LENGTH and _ENTITY_PATTERN.fullmatch(span)
    left_gap, right_gap = gaps[first], gaps[stop]
    return (
        f"made of {class_names}",
        f"shape {shape}",
        f"form {entity_match and entity_match.lastgroup}",
        f"{class_names} joined by {''.join(sorted(set(''.join(gaps[first + 1 : stop]))))}",
        f"{class_names} digits {min(len(digits), 20) if class_names == '9' else bool(digits)}",
        f"{class_names} check digit {class_names == '9' and 13 <= len(digits) <= 19 and passes_luhn(digits)}",
        f"{class_names} tokens {stop - first} length {len(span).bit_length()}",
        f"{class_names} after {words[first - 1].lower()}",
        f"{class_names} two after {words[first - 2].lower()}",
        f"{class_names} left {_boundary_feature(left_gap, classes[first - 1], classes[first])}",
        f"{class_names} right {_boundary_feature(right_gap, classes[stop], classes[stop - 1])}",
    )


def _boundary_feature(gap: str, neighbour_class: str, token_class: str) -> str:
    """Classify how a span boundary connects to the adjacent token, since entities rarely split connected tokens."""
    if neighbour_class and len(gap) <= 2 and " " not in gap:
        return "attached"
    return (
        "continued" if neighbour_class == token_class and gap in (" ", ") ") else "free"
    )


def classify_word(word: str) -> str:
    if word.isdigit():
        return "9"
    if word.isalpha() and word.istitle():
        return "A"
    if word.isalpha() and (word == word.lower() or word.isupper()):
        return "a"
    return word and "x"
