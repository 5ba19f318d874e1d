"""Batch text encoding with the ``tokenizers`` library inside a Spark task."""

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.arrays import Ragged, split_words

# Cache limit, at about 40 bytes per word. A full cache is cleared and refills with frequent words.
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " Two  words,\t3\n\nlines\r\n\x0b\x0cthat's all. "


class WordEncoder:
    """Caching encoder that matches the tokenizer's ids for full texts, adding no special tokens.

    A tokenizer that discards whitespace encodes each word independently, so each distinct word is
    encoded once and texts are assembled from the cached ids. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_tokens = self._ask([_WHITESPACE_PROBE])
        word_tokens = self._ask(_WHITESPACE_PROBE.split())
        self._drops_spacing = np.array_equal(text_tokens.values, word_tokens.values)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._drops_spacing:
            return self._ask(texts.fill_null("").to_pylist())
        word_indices, distinct_words = split_words(texts)
        token_ids = Ragged.of_lists(
            self._ids_of(distinct_words).take(word_indices.values)
        )
        return Ragged(token_ids.values, token_ids.offsets[word_indices.offsets])

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding any cache misses. ``words`` must be distinct."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        words = words.cast(self._words.type)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batches = itertools.batched(
            uncached_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask_for_words, batches)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _ask(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        token_ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.int32,
        )
        return Ragged.of_lengths(token_ids, list(map(len, encodings)))

    def _ask_for_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return Ragged.of_lengths(np.array(encoding.ids, np.int32), lengths).to_arrow()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return this Python worker's encoder, reusing its word cache across tasks."""
    return WordEncoder(definition)
