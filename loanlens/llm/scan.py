"""Words of whole Arrow text columns, found and hashed with NumPy.

Python loops over characters or words are too slow for a corpus. Here all texts of an
Arrow batch are scanned together: byte tables tell word bytes from separators, and each
word gets a 64-bit hash that stands for it in comparisons. Two different words share a
hash with a probability of about 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Texts are scanned in slices of about this many bytes, which bounds the scratch memory.
SLICE_BYTES = 4_000_000

_BYTES = np.arange(256, dtype=np.uint8)
#: Word bytes when words are split at spaces, tabs, line ends and form feeds.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Word bytes when words are runs of letters A-Z, digits and characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 256
_STEP = np.random.default_rng(20240607).integers(0, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[raw]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 offsets of the texts in them.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``size`` bytes, each of one text at least."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


@dataclass
class Words:
    """Words of several texts, in order."""

    data: np.ndarray  # bytes of all texts as compared, with eight zero bytes behind
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # for each text its first word, and at the end the number of words
    hashes: np.ndarray  # 64-bit hash of each word
    offsets: np.ndarray  # first byte of each text, and at the end the number of bytes

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of each run of ``size`` words inside one text, and the run's hash."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        fits = np.repeat(self.first[1:], self.counts)[:n] - np.arange(n) >= size
        return np.flatnonzero(fits), run_hashes(self.hashes, size)[fits]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries."""
    return run_hashes_at(hashes, slice(0, max(len(hashes) - size + 1, 0)), size)


def run_hashes_at(hashes: np.ndarray, at: np.ndarray | slice, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive entries from each position in ``at``."""
    if isinstance(at, slice):
        total = np.full(at.stop - at.start, size, np.uint64)
        for k in range(size if len(total) else 0):
            total += hashes[at.start + k : at.stop + k] * _STEP[k]
    else:
        total = np.full(len(at), size, np.uint64)
        for k in range(size):
            total += hashes[at + k] * _STEP[k]
    return mix(total)


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Words of every text: the longest runs of ``word_bytes``, A-Z in lower case if asked."""
    raw, offsets = text_bytes(texts)
    data = np.zeros(len(raw) + 8, np.uint8)
    data[:-8] = _LOWER[raw] if lower else raw
    inside = word_bytes[raw]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[begin] = inside[begin]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[begin[1:] - 1] = inside[begin[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends), offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``, which must have eight more bytes than the spans use."""
    eight = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _STEP[-1]
    if not len(out):
        return out
    out = mix(out ^ (eight[starts] & _KEEP_BYTES[np.minimum(left, 8)]))
    more = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
    at = 8
    while len(more):
        part = eight[starts[more] + at] & _KEEP_BYTES[np.minimum(left[more] - at, 8)]
        out[more] = mix(out[more] * _STEP[-2] + part)
        at += 8
        more = more[left[more] > at]
    for k in np.flatnonzero(left > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest()
        out[k] = np.frombuffer(digest, np.uint64)[0]
    return out


def covered(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a run of ``size`` words from one of ``starts``."""
    change = np.bincount(starts, minlength=words + 1) - np.bincount(starts + size, minlength=words + 1)
    return np.cumsum(change[:words]) > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the entries of each text; ``first`` as in :class:`Words`."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def squeeze(values: np.ndarray) -> bytes:
    """Sorted integers as their bytes by place, which compress well."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def unsqueeze(content: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(content), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
