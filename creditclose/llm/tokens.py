"""Batch-encode texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from creditclose.llm.arrays import lengths_to_offsets, concat_ranges, split_words

# An encoder's word cache is cleared when it exceeds this many entries.
MAX_CACHED_WORDS = 1_500_000

# A plain word consists of these letters, optionally followed by this punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?)#*$%&"

# Used to check whether a tokenizer encodes each word independently of surrounding whitespace.
_PROBE_TEXT = " The  quick\tfox's\n\n2017 dogs, (Ärger)\r\nCAFÉ! Straße. of the \u0301a 東京 a\x0bb\x0c"

# Flattened token ids and the offsets that delimit each row.
RaggedArray = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str | os.PathLike
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the worker's cached encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse the broadcast value across tasks, so the encoder's word cache persists too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """A caching equivalent of ``Tokenizer.encode`` without special tokens, truncation or padding.

    Most words in a corpus are repeats, so if the tokenizer ignores whitespace, each distinct word
    is encoded once and cached. If it also ignores case and splits off punctuation, plain words use
    a fast path: they are cached by their letters alone, which are passed directly to the
    tokenizer's model. Both properties are probed when the tokenizer is loaded.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = self._encode_each(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._by_word = full_text_ids == list(chain(*per_word_ids))
        self._spelling = self._model_spelling() if self._by_word else None
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the flattened token ids of all texts and the offset of each text."""
        if not self._by_word:
            return _to_ragged_array(self._encode_each(texts.to_pylist()))

        words, bounds = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, offsets = _gather_rows(
            *self._word_ids(dict_encoded.dictionary), dict_encoded.indices.to_numpy()
        )
        return ids, offsets[bounds]

    def _word_ids(self, words: pa.Array) -> RaggedArray:
        is_plain = self._matching(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        cache_indices = self._entries(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _gather_rows(
            self._ids, self._offsets, cache_indices.reshape(2, -1).T.ravel()
        )
        return ids, offsets[::2]

    def _matching(self, words: pa.Array, pattern: str) -> np.ndarray:
        """Return a mask of words matching ``pattern``, or all false if there is no fast path."""
        if self._spelling is None:
            return np.zeros(len(words), bool)
        return np.asarray(pc.match_substring_regex(words, pattern))

    def _model_spelling(self) -> dict[int, str] | None:
        """Map each letter to its normalised form, or return ``None`` if there is no fast path."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        parts = {
            ord(x): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(x))
            for x in _LETTERS
        }
        char_map = {
            code: "".join(text for text, _ in pieces) for code, pieces in parts.items()
        }

        stems = [_LETTERS, _LETTERS[::-1], *_LETTERS, "Straße", "quickly"]
        (punctuation_ids,) = self._encode_each([_PUNCTUATION])
        fast_path_ids = self._encode_letters([stem.lower() for stem in stems], char_map)
        expected = self._encode_each([stem + _PUNCTUATION for stem in stems])
        return (
            char_map
            if [ids + punctuation_ids for ids in fast_path_ids] == expected
            else None
        )

    def _encode_letters(
        self, stems: Sequence[str], char_map: dict[int, str]
    ) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        normalized = (
            stem if stem.isascii() else stem.translate(char_map) for stem in stems
        )
        return [[token.id for token in tokenize(stem)] for stem in normalized]

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = _to_ragged_array([])

    def _encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            encoding.ids
            for batch in batched(texts, 256)
            for encoding in encode(list(batch))
        ]

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words first."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_stem = self._matching(
            distinct_words.take(misses), f"^[{_LETTERS.lower()}]+$"
        )
        misses = np.concatenate((misses[is_stem], misses[~is_stem]))
        num_stems = is_stem.sum()
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        stem_ids = self._encode_letters(
            new_words[:num_stems].to_pylist(), self._spelling
        )
        ids, offsets = _to_ragged_array(
            stem_ids + self._encode_each(new_words[num_stems:].to_pylist())
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate((self._offsets, len(self._ids) + offsets[1:]))
        self._ids = np.concatenate((self._ids, ids))
        return cache_indices


def _gather_rows(ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> RaggedArray:
    """Return the selected rows of a ragged array as a new ragged array."""
    counts = offsets[rows + 1] - offsets[rows]
    return ids[concat_ranges(offsets[rows], counts)], lengths_to_offsets(counts)


def _to_ragged_array(id_lists: Sequence[list[int]]) -> RaggedArray:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths_to_offsets(
        list(map(len, id_lists))
    )
