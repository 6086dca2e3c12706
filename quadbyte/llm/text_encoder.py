"""Encode text with a ``tokenizers`` file, caching token ids to avoid re-encoding common words."""

import itertools
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quadbyte.functions.sizes import MIB
from quadbyte.llm import pretokens
from quadbyte.llm.columns import TOKEN_ID_DTYPE
from quadbyte.llm.exchange import to_binary_column
from quadbyte.llm.tasks import sizes_to_offsets, to_python_list
from quadbyte.sources.arrow import byte_lengths, get_data_buffer

CACHE_BYTES = 32 * MIB

_WORDS_PER_BATCH = 4096

# Overhead per cache entry: one Arrow offset for the word and one for its token ids.
_OFFSET_BYTES = 8


class TextEncoder:
    """A tokenizer with an LRU cache of token ids per word, limited to ``memory_bytes``.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    The cache affects only performance, never the resulting ids.
    """

    def __init__(self, content: bytes, memory_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    @property
    def remembered(self) -> list[str]:
        """The cached words, with those from the most recent call first."""
        return to_python_list(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and the token count per text. Texts must be non-null."""
        if not self._splits_by_pattern():
            encode = self._tokenizer.encode
            id_lists = [
                encode(text, add_special_tokens=False).ids
                for text in to_python_list(texts)
            ]
            return np.fromiter(itertools.chain(*id_lists), TOKEN_ID_DTYPE), np.array(
                [*map(len, id_lists)]
            )

        pretokenized = pretokens.split(texts)
        packed_ids = pretokenized.assemble(self._recall(pretokenized.words))
        token_counts = byte_lengths(packed_ids) // TOKEN_ID_DTYPE.itemsize
        return np.frombuffer(get_data_buffer(packed_ids), TOKEN_ID_DTYPE), token_counts

    def _splits_by_pattern(self) -> bool:
        """Return whether encoding pre-tokens independently matches encoding the whole text."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words, encoding cache misses and updating the LRU order."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_unused = input_indices < 0
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[~is_unused]] = np.flatnonzero(~is_unused)
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._ids) + np.arange(len(miss_indices))
        packed_ids = pa.concat_arrays(
            [self._ids, self._merge(words.take(miss_indices))]
        ).take(cache_indices)

        all_words = pa.concat_arrays([words, self._words.filter(is_unused)])
        all_ids = pa.concat_arrays([packed_ids, self._ids.filter(is_unused)])
        entry_sizes = byte_lengths(all_words) + byte_lengths(all_ids) + _OFFSET_BYTES
        num_retained = np.searchsorted(
            np.cumsum(entry_sizes), self._memory_bytes, "right"
        )
        self._words, self._ids = all_words[:num_retained], all_ids[:num_retained]
        return packed_ids

    def _merge(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Words are pre-tokenized, so the model is called directly."""
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        token_ids = []
        offsets = [0]
        for batch_start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[batch_start : batch_start + _WORDS_PER_BATCH]

            # The byte-level alphabet has one character per byte, so word offsets are preserved.
            byte_level_text = to_byte_level(
                get_data_buffer(batch).to_pybytes().decode()
            )
            for start, end in itertools.pairwise(
                sizes_to_offsets(byte_lengths(batch)).tolist()
            ):
                token_ids += map(get_id, tokenize(byte_level_text[start:end]))
                offsets.append(len(token_ids))
        return to_binary_column(np.array(token_ids, TOKEN_ID_DTYPE), np.diff(offsets))
