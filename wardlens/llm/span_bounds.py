"""Vectorised pruning of candidate spans that a model can never select.

Each span gets a bit-packed signature of its token and character classes, size and boundary types. Features fully
determined by the signature contribute their exact weight; the rest contribute their maximum compatible weight.
The sum is an upper bound on the span's score, so pruning spans whose bound is too low never changes the labelling.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wardlens.llm.chunks import from_flat_bytes
from wardlens.llm.semi_crf import SemiCrf
from wardlens.llm.span_features import (
    MAX_SHAPE_LENGTH,
    MAX_TOKENS,
    SHAPE_TRANSLATION,
    classify_word,
)

# Maximum number of signatures whose bounds are cached across chunks.
MAX_CACHED_SIGNATURES = 1 << 17

_CLASSES = "9Aax"
_LINKS = ("free", "attached", "continued")
_CLASS_NAMES_BY_MASK = [
    "".join(name for bit, name in enumerate(_CLASSES) if mask >> bit & 1)
    for mask in range(16)
]
# Signature layout, from the least significant bit: word classes, these character bits, flags, then numeric fields.
_CHARACTER_BITS = {
    character: 1 << bit
    for bit, character in enumerate("9Aa " + string.punctuation, len(_CLASSES))
}
_OTHER_LETTER, _OTHER_MARK, _AT, _DOT, _LONG, _BROKEN = (
    1 << bit for bit in range(40, 46)
)
_LEFT, _RIGHT, _LENGTH, _TOKENS = 46, 48, 50, 56
_PUNCTUATION_MASK = (
    sum(_CHARACTER_BITS[char] for char in " " + string.punctuation) | _OTHER_MARK
)
_SHAPE_MASK = sum(_CHARACTER_BITS.values()) | _OTHER_LETTER | _OTHER_MARK
_ROUNDING_TOLERANCE = 1e-6


class SpanBounds:
    """Upper bounds on each span's score gain under a model."""

    def __init__(self, model: SemiCrf):
        self._rows = model.feature_rows
        self._weights = model.weights[:, 1:]
        self._gains = model.best_gains()[1:]
        self._bounds = {}
        self._joined = defaultdict(list)
        self._cues = {"": 1}
        shapes, cues = [], []
        for name, row in self._rows.items():
            prefix, _, rest = name.partition(" ")
            if prefix == "shape":
                shapes.append((_character_weight_bound(rest.lstrip("+(")), row))
            elif rest.startswith("joined by "):
                self._joined[
                    prefix, _character_weight_bound(rest.removeprefix("joined by "))
                ].append(row)
            elif rest.startswith(("after ", "two after ")):
                cue_id = self._cues.setdefault(
                    rest.rpartition(" ")[2], len(self._cues) + 1
                )
                cues.append(
                    (
                        int(rest.startswith("two")),
                        cue_id,
                        _CLASS_NAMES_BY_MASK.index(prefix),
                        row,
                    )
                )
        self._shapes, self._shape_rows = np.array(shapes, np.int64).reshape(-1, 2).T
        self._cue_rows = np.zeros(
            (2, len(self._cues) + 1, len(_CLASS_NAMES_BY_MASK)), np.int32
        )
        for lag_index, cue_id, class_mask, row in cues:
            self._cue_rows[lag_index, cue_id, class_mask] = row

    def promising(self, text: str) -> dict[int, np.ndarray]:
        """Return the sorted ``(first, stop)`` token ranges that remain after pruning, keyed by line number."""
        codepoints = np.frombuffer(f"\n{text}\n\n".encode("utf-32-le"), np.uint32)
        mask_lookup = np.zeros(codepoints.max() + 1, np.int64)
        for codepoint in np.flatnonzero(np.bincount(codepoints)):
            mask_lookup[codepoint] = (
                _BROKEN
                if chr(codepoint) == "\n"
                else _character_weight_bound(chr(codepoint))
            )
        offsets = (
            np.flatnonzero(
                np.diff((mask_lookup & (_PUNCTUATION_MASK | _BROKEN) == 0)[codepoints])
            )
            + 1
        )
        if not len(offsets) or not len(self._gains):
            return {}
        token_lines = (
            np.searchsorted(np.flatnonzero(codepoints == ord("\n")), offsets[::2]) - 1
        )
        classes, cues = self._describe_words(codepoints, offsets, token_lines)
        cue_rows = self._cue_rows.reshape(2, -1)
        max_weights = self._weights.max(axis=1)
        candidates = []
        for size, signatures in _compute_span_signatures(
            codepoints,
            offsets,
            np.bitwise_or.reduceat(mask_lookup[codepoints], offsets),
            classes,
        ):
            encoded = pa.array(signatures).dictionary_encode()
            bounds, codes = (
                np.array(list(map(self._bound, encoded.dictionary.to_pylist()))),
                encoded.indices.to_numpy(),
            )
            lag1_rows, lag2_rows = (
                rows[cue[: len(codes)] | signatures & 15]
                for rows, cue in zip(cue_rows, cues)
            )
            starts = np.flatnonzero(
                bounds.max(axis=1).take(codes)
                + max_weights.take(lag1_rows)
                + max_weights.take(lag2_rows)
                > 0
            )
            label_bounds = (
                bounds[codes[starts]]
                + self._weights[lag1_rows[starts]]
                + self._weights[lag2_rows[starts]]
            )
            candidates.append(
                starts[(label_bounds > 0).any(axis=1)] * MAX_TOKENS + size - 1
            )
        starts, extra_tokens = np.divmod(
            np.sort(np.concatenate(candidates)), MAX_TOKENS
        )
        line_numbers, splits = np.unique(token_lines[starts], return_index=True)
        starts = starts - np.searchsorted(token_lines, token_lines[starts])
        return dict(
            zip(
                line_numbers.tolist(),
                np.split(
                    np.column_stack([starts, starts + extra_tokens + 1]), splits[1:]
                ),
            )
        )

    def _describe_words(
        self, codepoints: np.ndarray, offsets: np.ndarray, token_lines: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's class bit and the ``_cue_rows`` offsets of the two preceding words on its line."""
        encoded = (
            from_flat_bytes(codepoints, offsets)
            .take(np.arange(0, len(offsets), 2))
            .dictionary_encode()
        )
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        words = " ".encode("utf-32-le").join(distinct).decode("utf-32-le").split(" ")
        codes = encoded.indices.to_numpy()
        classes = np.array(
            [1 << _CLASSES.index(classify_word(word)) for word in words]
        )[codes]
        cue_ids = np.array([self._cues.get(word.lower(), 0) for word in words])[codes]
        cues = np.full((2, len(cue_ids)), self._cues[""])
        for lag in (1, 2):
            cues[lag - 1, lag:] = np.where(
                token_lines[lag:] == token_lines[:-lag], cue_ids[:-lag], self._cues[""]
            )
        return classes, cues * len(_CLASS_NAMES_BY_MASK)

    def _bound(self, signature: int) -> np.ndarray:
        if signature not in self._bounds:
            if len(self._bounds) >= MAX_CACHED_SIGNATURES:
                self._bounds.clear()
            max_weights = (
                self._weights[rows].max(axis=0)
                for rows in self._possible_rows(signature)
            )
            self._bounds[signature] = self._gains + (
                -np.inf
                if signature == _BROKEN
                else sum(max_weights) + _ROUNDING_TOLERANCE
            )
        return self._bounds[signature]

    def _possible_rows(self, signature: int) -> Iterator[Iterable[int]]:
        """Yield the weight rows compatible with the signature for each feature, excluding preceding-word features."""
        class_names = _CLASS_NAMES_BY_MASK[signature & 15]
        shape = signature & _SHAPE_MASK
        n_tokens = signature >> _TOKENS
        length_bucket = signature >> _LENGTH & 63
        is_compatible = (
            self._shapes & ~shape == 0 if signature & _LONG else self._shapes == shape
        )
        yield np.append(self._shape_rows[is_compatible], 0)
        separator_rows = self._joined.get(
            (class_names, signature & _PUNCTUATION_MASK), [0]
        )
        yield [*separator_rows, 0] if signature & _OTHER_MARK else separator_rows
        forms = {
            None: True,
            "address": signature & (_AT | _CHARACTER_BITS["@"]) and signature & _DOT,
            "date": "9" in class_names and n_tokens >= 3,
            "colons": signature & _CHARACTER_BITS[":"] and n_tokens >= 3,
            "hexadecimal": n_tokens == 1 and length_bucket >= 5,
        }
        digit_counts = (
            range(21)
            if class_names == "9"
            else [bool(signature & _CHARACTER_BITS["9"])]
        )
        for feature_names in (
            [f"made of {class_names}"],
            [f"form {form}" for form, is_possible in forms.items() if is_possible],
            [f"{class_names} digits {count}" for count in digit_counts],
            [
                f"{class_names} check digit {is_valid}"
                for is_valid in {False, class_names == "9"}
            ],
            [f"{class_names} tokens {n_tokens} length {length_bucket}"],
            [f"{class_names} left {_LINKS[signature >> _LEFT & 3]}"],
            [f"{class_names} right {_LINKS[signature >> _RIGHT & 3]}"],
        ):
            yield [self._rows.get(name, 0) for name in feature_names]


def _compute_span_signatures(
    codepoints: np.ndarray,
    offsets: np.ndarray,
    char_masks: np.ndarray,
    classes: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each span size in tokens with the signatures of all spans of that size, indexed by start token.

    ``offsets`` alternates between token starts and gap starts.
    """
    starts = offsets[::2]
    ends = offsets[1::2]
    widths = np.diff(offsets, append=len(codepoints))
    leading_codes = (
        codepoints[offsets],
        codepoints[offsets + 1],
        codepoints.take(offsets + 2, mode="clip"),
    )

    def matches(literal: str) -> np.ndarray:
        return np.all(
            [
                widths == len(literal),
                *(codes == ord(char) for codes, char in zip(leading_codes, literal)),
            ],
            axis=0,
        )

    masks = char_masks | matches("at") * _AT | (matches("dot") | matches(".")) * _DOT
    token_masks = masks[::2] | classes
    gap_masks = masks[1::2]
    is_attached = (widths[1::2] <= 2) & (
        gap_masks & (_CHARACTER_BITS[" "] | _BROKEN) == 0
    )
    boundary_types = is_attached + 2 * (
        (classes == np.roll(classes, -1)) & (matches(" ") | matches(") "))[1::2]
    )
    has_plus = codepoints[starts - 1] == ord("+")
    in_parens = (codepoints[starts - 1] == ord("(")) & (codepoints[ends] == ord(")"))
    span_masks = token_masks | np.roll(boundary_types, 1) << _LEFT
    extension_masks = gap_masks[:-1] | token_masks[1:]
    right_bits = boundary_types << _RIGHT
    for extra_tokens in range(min(MAX_TOKENS, len(token_masks))):
        if extra_tokens:
            span_masks = span_masks[:-1] | extension_masks[extra_tokens - 1 :]
        lengths = (
            ends[extra_tokens:]
            - (starts - (has_plus | in_parens if extra_tokens else has_plus))[
                : len(span_masks)
            ]
        )
        length_bits = (
            np.frexp(lengths)[1].astype(np.int64) << _LENGTH
            | (lengths > MAX_SHAPE_LENGTH) * _LONG
        )
        yield extra_tokens + 1, np.where(
            span_masks & _BROKEN,
            _BROKEN,
            span_masks
            | right_bits[extra_tokens:]
            | length_bits
            | extra_tokens + 1 << _TOKENS,
        )


def _character_weight_bound(text: str) -> int:
    shape = text.translate(SHAPE_TRANSLATION)
    return sum(
        {
            _CHARACTER_BITS.get(char, _OTHER_LETTER if char.isalnum() else _OTHER_MARK)
            for char in shape
        }
    )
