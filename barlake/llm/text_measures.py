"""Text metrics used by the quality rules, computed in a single pass."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.text import (
    as_numpy,
    split_lines,
    segment_ids,
    segment_sums,
    make_text_udf,
    split_words,
)

register_pickle_by_value(__name__)

TEXT_METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_repeat_words": "words in a window of three words that the text holds more than once",
    "n_lettered_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_stop_words": "words in STOP_WORDS",
    "n_abusive_words": "words in the given list of abusive ones",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Common function words of English, French, German and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for was
    le la les de des du et un une que pour dans
    der die das und ist von zu mit den ein eine nicht
    el los las y en con para por una es del
""".split()

# English insults and obscenities.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit clown cretin cunt degenerate dickhead disgusting dumb dumbass filth fuck fucking
    idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit slut stupid trash vermin
    whore worthless
""".split()


def compute_text_metrics(
    text: Column | str, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> Column:
    """Return a struct of all `TEXT_METRICS` for the full text. Every metric is 0 for null."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = _compute_word_metrics(texts, abusive_words) | _compute_line_metrics(
            texts
        )
        return pa.StructArray.from_arrays(
            [counts[name] for name in TEXT_METRICS], list(TEXT_METRICS)
        )

    return make_text_udf(
        compute_metrics, ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    )(text)


def normalize_words(text: Column | str) -> Column:
    """Split a text into words for word list lookups: A-Z lower-cased and surrounding ASCII punctuation stripped."""

    def split_and_normalize(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return pa.ListArray.from_arrays(offsets, _normalize_word_array(words))

    return make_text_udf(split_and_normalize, "array<string>")(text)


def _normalize_word_array(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.ascii_lower(words), string.punctuation)


def _compute_word_metrics(
    texts: pa.Array, abusive_words: Sequence[str]
) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    ids, vocab = _dictionary_encode(words)
    normalized = _normalize_word_array(vocab)
    vocab_metrics = {
        "word_chars": pc.utf8_length(vocab),
        "n_symbols": pc.count_substring_regex(vocab, "[#*$%&|<>]"),
        "n_lettered_words": pc.match_substring_regex(vocab, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(vocab),
        "n_stop_words": pc.is_in(normalized, pa.array(STOP_WORDS)),
        "n_abusive_words": pc.is_in(normalized, pa.array(abusive_words, pa.string())),
    }
    counts = {
        name: segment_sums(as_numpy(values)[ids], offsets)
        for name, values in vocab_metrics.items()
    }
    is_repeated = _in_repeated_trigram(ids, len(vocab), segment_ids(offsets))
    return counts | {
        "n_words": np.diff(offsets),
        "n_repeat_words": segment_sums(is_repeated, offsets),
    }


def _in_repeated_trigram(
    ids: np.ndarray, n_ids: int, text_ids: np.ndarray
) -> np.ndarray:
    """Flag the words in any trigram that repeats within its text. Trigrams are dictionary-encoded, not hashed."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids, _ = _dictionary_encode(
        pa.array((text_ids[starts] * n_ids + ids[starts]) * n_ids + ids[starts + 1])
    )
    trigram_ids, _ = _dictionary_encode(pa.array(bigram_ids * n_ids + ids[starts + 2]))
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = split_lines(texts)
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = as_numpy(pc.not_equal(trimmed, ""))
    ids, distinct_lines = _dictionary_encode(lines)
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(segment_ids(offsets) * len(distinct_lines) + ids, return_index=True)[
            1
        ]
    ] = False
    line_metrics = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": as_numpy(pc.match_substring_regex(trimmed, "^[-*•‣◦] ")),
        "n_ellipsis_lines": as_numpy(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }
    return {
        name: segment_sums(values, offsets) for name, values in line_metrics.items()
    }


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
