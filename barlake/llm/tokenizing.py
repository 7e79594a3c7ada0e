"""Encode batches of texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.text import as_numpy, lengths_to_offsets, segment_sums, split_words

register_pickle_by_value(__name__)

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 500
# Lower-case letters of western European languages, none of which combines with an adjacent character.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
PLAIN_WORD = re.compile(f"[{PLAIN_LETTERS}]+")


class TextEncoder:
    """Batch encoder that produces the same ids as tokenizing each full text, without adding special tokens.

    A tokenizer that uses an end-of-word suffix, ignores case and drops whitespace encodes each word independently. Each
    distinct word is then tokenized once and cached, which is many times faster. Words made of `PLAIN_LETTERS` are
    passed directly to the model, provided the tokenizer doesn't pre-split them and only normalises them per character.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content.lower().encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            token for word in ("a", "it", ".", "b", ",!") for token in self._ids(word)
        ]
        has_end_of_word_suffix = bool(
            getattr(self.tokenizer.model, "end_of_word_suffix", None)
        )
        self.is_wordwise = (
            has_end_of_word_suffix and self._ids(" a\t\n\v\f\rIt. b,! ") == per_word_ids
        )
        self.spelling = self._plain_spelling()
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the token count of each text."""
        if not self.is_wordwise:
            per_text_ids = [
                np.array(self._ids(text), np.uint32) for text in as_numpy(texts)
            ]
            return np.concatenate(per_text_ids), np.array(
                [len(ids) for ids in per_text_ids]
            )
        words, offsets = split_words(self._with_fewer_word_forms(texts))
        encoded = words.dictionary_encode()
        packed = pa.array(
            self._packed_ids(as_numpy(encoded.dictionary)), pa.large_binary()
        ).take(encoded.indices)
        lengths = segment_sums(pc.binary_length(packed).to_numpy(), offsets) // 4
        return np.frombuffer(packed.buffers()[2], np.uint32, lengths.sum()), lengths

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table from plain letters to model input, or None if preprocessing isn't per character."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(PLAIN_WORD.fullmatch(token.decode()) for token in self.added)
        ):
            return None

        def preprocess(text: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(letter): "".join(preprocess(letter)) for letter in PLAIN_LETTERS
        }
        return (
            char_map
            if preprocess(PLAIN_LETTERS) == [PLAIN_LETTERS.translate(char_map)]
            else None
        )

    def _with_fewer_word_forms(self, texts: pa.Array) -> pa.Array:
        """Lower-case A-Z and split off a following "." or ",", giving fewer distinct words but the same token ids."""
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        lowered = b"".join(as_numpy(texts.cast(pa.large_binary()))).lower()
        # The tokenizer matches added tokens before lower-casing.
        if any(token in lowered for token in self.added):
            return texts
        data = np.frombuffer(lowered, np.uint8)
        punct_indices = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_indices = punct_indices[
            (data[punct_indices - 1] >= ord("a"))
            & (data[punct_indices - 1] <= ord("z"))
        ]
        buffers = offsets + np.searchsorted(split_indices, offsets), np.insert(
            data, split_indices, ord(" ")
        )
        return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))

    def _packed_ids(self, words: np.ndarray) -> list[bytes]:
        """Return the token ids of each distinct word, packed as four bytes per id. Only cache misses are tokenized."""
        packed = list(map(self.remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self.remembered) + len(cache_misses) > MAX_CACHED_WORDS:
            self.remembered.clear()
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            new_words = words[indices].tolist()
            ids_by_word = self._through_model(new_words) if self.spelling else {}
            ids_by_word |= self._through_tokenizer(
                [word for word in new_words if word not in ids_by_word]
            )
            for index, word in zip(indices, new_words):
                packed[index] = ids_by_word[word]
                if len(word) <= MAX_CACHED_WORD_LENGTH:
                    self.remembered[word] = packed[index]
        return packed

    def _through_model(self, words: list[str]) -> dict[str, bytes]:
        """Return packed token ids for the words matching `PLAIN_WORD`, calling the model directly."""
        tokenize = self.tokenizer.model.tokenize
        return {
            word: array(
                "I", [token.id for token in tokenize(word.translate(self.spelling))]
            ).tobytes()
            for word in filter(PLAIN_WORD.fullmatch, words)
        }

    def _through_tokenizer(self, words: list[str]) -> dict[str, bytes]:
        """Return packed token ids for arbitrary words, using a single tokenizer call."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32).tobytes()
        word_starts = lengths_to_offsets(
            np.array([len(word) + 1 for word in words], np.int64)
        )
        bounds = (
            4 * np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        ).tolist()
        return {
            word: ids[start:end] for word, start, end in zip(words, bounds, bounds[1:])
        }
