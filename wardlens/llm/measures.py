"""Text structure metrics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.chunks import TokenizedTexts, to_flat_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)

# Length-independent ratios, as (numerator, denominator) column names.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case_words": ("n_upper_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
}


def compute_text_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text, given its tokenised words.

    ``word_chars`` counts code points. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    A word is repeated if it is part of an n-gram of ``REPEAT_WINDOW_WORDS`` words that occurs more than once in the text.
    """
    data, offsets = to_flat_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines_per_text).to_numpy()
    )[has_word]
    distinct_keys = np.unique(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words in repeated n-grams, extending n-grams one word at a time and pruning unique ones."""
    row_indices = np.append(words.rows, -1)
    starts = np.arange(len(words.rows))
    ngram_ids = words.rows
    for offset in range(REPEAT_WINDOW_WORDS):
        in_same_text = row_indices[starts + offset] == row_indices[starts]
        starts = starts[in_same_text]
        ngram_keys = ngram_ids[in_same_text] << 32 | words.codes[starts + offset]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.rows), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return np.bincount(words.rows[is_covered], minlength=words.n_texts)
