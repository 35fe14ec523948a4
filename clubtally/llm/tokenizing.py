"""Batch encoding of texts into token ids with the `tokenizers` library."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from clubtally.llm.words import (
    TokenizedTexts,
    as_lists,
    sizes_to_offsets,
    concat_ranges,
)

CACHED_WORDS = 800_000
WORDS_PER_CALL = 200


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's JSON `definition` and the EOS token id appended to every document.

    Set `drops_spaces` if the tokenizer splits on whitespace and emits no tokens for it. Texts are
    then encoded word by word, with each distinct word encoded only once, which is much faster.
    """

    definition: str
    end_id: int
    drops_spaces: bool = False

    @classmethod
    def load(cls, path: str | Path, end_id: int, drops_spaces: bool = False) -> Self:
        """Read the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, drops_spaces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, both including EOS."""
        if self.drops_spaces:
            token_ids, counts = _word_encoder(self.definition).encode(
                TokenizedTexts.of(texts)
            )
        else:
            token_ids, counts = _encode(_tokenizer(self.definition), texts.to_pylist())
        return np.insert(token_ids, np.cumsum(counts), self.end_id), counts + 1


class _WordEncoder:
    """Word encoder with a bounded token id cache that lasts for the life of the worker process.

    The cache is stored in flat arrays, which use a fifth of the memory of a dictionary.
    """

    def __init__(self, definition: str):
        self._tokenizer = _whole_text_tokenizer(definition)
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._separator = self._tokenizer.token_to_id("\n")
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._bounds = np.zeros(1, np.int64)

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        cache_indices = self._entries(words.vocabulary)
        starts = self._bounds[cache_indices]
        ends = self._bounds[cache_indices + 1]
        tokens_per_word = (ends - starts)[words.codes]
        token_ids = self._ids[concat_ranges(starts[words.codes], tokens_per_word)]
        self._forget()
        return token_ids.astype(np.uint32), words.total(tokens_per_word)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        matches = pc.index_in(self._known, value_set=unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(unique_words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache `words`, many per tokenizer call, each followed by a separator token."""
        batch_offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        lines = pc.binary_join(as_lists(batch_offsets, words), "\n").to_pylist()
        token_ids, _ = _encode(self._tokenizer, [f"{line}\n" for line in lines])
        ends = np.flatnonzero(token_ids == self._separator)
        self._known = pa.concat_arrays([self._known, words])
        self._bounds = np.append(
            self._bounds, len(self._ids) + ends - np.arange(len(ends))
        )
        self._ids = np.append(
            self._ids, np.delete(token_ids, ends).astype(self._ids.dtype)
        )

    def _forget(self) -> None:
        """Evict the newest entries over the cache limit, as frequent words tend to appear early."""
        self._known = self._known[:CACHED_WORDS]
        self._bounds = self._bounds[: CACHED_WORDS + 1]
        self._ids = self._ids[: self._bounds[-1]]


def _whole_text_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts serially. Spark already runs one task per core, so more threads do not help."""
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    counts = np.fromiter(map(len, encoded), np.int64)
    return np.fromiter(chain.from_iterable(encoded), np.uint32), counts


_tokenizer = lru_cache(maxsize=1)(_whole_text_tokenizer)
_word_encoder = lru_cache(maxsize=1)(_WordEncoder)
