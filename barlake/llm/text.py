"""The words and lines of a batch of texts as flat Arrow arrays, for the steps that run as NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20


def iter_chunks(
    texts: pa.Array, *others: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Cut the columns into runs of rows with at most `piece_bytes` of text, which bounds a task's working memory.

    A longer text is a run of its own, never cut. Null texts become empty.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    first = 0
    while first < len(texts):
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1,
        )
        yield tuple(column[first:stop] for column in (texts, *others))
        first = stop


def make_text_udf(
    kernel: Callable[..., pa.Array], returns: str, piece_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies `kernel` to the `pieces` of a text column and any further columns."""

    def over_pieces(*columns):
        return pa.concat_arrays(
            [kernel(*piece) for piece in iter_chunks(*columns, piece_bytes=piece_bytes)]
        )

    over_pieces.__name__ = kernel.__name__
    return F.arrow_udf(over_pieces, returns)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of `values`; 0 for an empty run."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=np.int64)
    return totals


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, which ASCII white space separates, and the offsets of each text's run of them."""
    trimmed = pc.ascii_trim_whitespace(texts)
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return split.flatten(), lengths_to_offsets(
        split.value_lengths().fill_null(0).to_numpy()
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines, which line feeds separate, and the offsets of each text's run. An empty text has one line."""
    split = pc.split_pattern(texts, "\n")
    return split.flatten(), lengths_to_offsets(split.value_lengths().to_numpy())


def as_numpy(values: pa.Array) -> np.ndarray:
    """The values, copied where their Arrow layout demands it."""
    return values.to_numpy(zero_copy_only=False)


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(split_words(texts)[1]))

    return make_text_udf(count_words, "bigint")(text)
