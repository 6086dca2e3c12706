"""Split texts into pre-tokens, the units within which byte-level BPE applies merges."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from quadbyte.llm.tasks import sizes_to_offsets
from quadbyte.sources.arrow import byte_lengths, get_data_buffer, split_by_size

# The split pattern used by public byte-level BPE vocabularies, and its contractions.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Maximum number of lookahead characters needed to determine where a pre-token ends.
LOOKAHEAD = 2

_BYTES_PER_BATCH = 1 << 20

# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1
_ASCII_CHAR_CLASSES = bytes(
    _CHAR_CLASS_PATTERN.match(chr(codepoint)).lastindex for codepoint in range(128)
) + bytes(128)


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts."""

    words: pa.Array
    """The distinct pre-tokens, as strings."""

    slots: np.ndarray
    """The index into ``words`` of each pre-token, in text order."""

    bounds: np.ndarray
    """Each text's start offset in ``slots``, followed by the end offset of the last text."""

    def assemble(self, values: pa.Array) -> pa.Array:
        """Concatenate the per-word bytes in ``values`` for each text, in pre-token order."""
        _, offsets, data = values.take(self.slots).buffers()
        text_offsets = np.frombuffer(offsets, np.int32, len(self.slots) + 1)[
            self.bounds
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(text_offsets) - 1, [None, pa.py_buffer(text_offsets), data]
        )


def split(texts: pa.Array) -> Pretokens:
    """Split non-null texts using a much faster, vectorized equivalent of ``PATTERN``."""
    buffer = get_data_buffer(texts)
    text_offsets = sizes_to_offsets(byte_lengths(texts))
    data = np.frombuffer(buffer, np.uint8)
    starts_by_batch = []
    for start, stop in split_by_size(np.diff(text_offsets), _BYTES_PER_BATCH):
        batch_offsets = text_offsets[start : stop + 1]
        is_boundary = _mark_boundaries(
            data[batch_offsets[0] : batch_offsets[-1]], batch_offsets - batch_offsets[0]
        )
        starts_by_batch.append(
            (np.flatnonzero(is_boundary[:-1]) + batch_offsets[0]).astype(np.int32)
        )
    token_offsets = np.concatenate(
        [*starts_by_batch, text_offsets[-1:]], dtype=np.int32
    )
    buffers = [None, pa.py_buffer(token_offsets), buffer]
    encoded = pa.Array.from_buffers(
        pa.string(), len(token_offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(token_offsets, text_offsets.astype(np.int32))
    return Pretokens(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    is_multibyte = data >= 0x80
    codepoints = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint8)
    lookup[codepoints] = 1
    for codepoint in np.flatnonzero(lookup).tolist():
        lookup[codepoint] = _CHAR_CLASS_PATTERN.match(chr(codepoint)).lastindex
    classes[is_multibyte] = np.repeat(
        lookup[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
    )
    return classes


def _mark_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts and the end of ``data``. Texts start at ``text_offsets``."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; an ASCII space joins the next pre-token.
    is_run_end = (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_text_boundary[1:-1]
    )
    is_boundary[1:-1] &= ~(is_run_end & (data[:-1] == ord(" ")))
    is_boundary[:-2] |= is_run_end & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_run_end & (data[:-1] >= 0x80))
    is_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    # Attach a contraction suffix to its apostrophe when the apostrophe starts a pre-token.
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary
