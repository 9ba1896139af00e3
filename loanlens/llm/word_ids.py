"""Token ids of whole text columns, with each distinct word encoded once per worker.

A byte-pair encoder spends microseconds on every word, and a corpus repeats its words.
Texts are cut where the encoder's own rules always cut them (between a word and the
white space before it), distinct pieces go to the tokenizer, and ids are put together
with NumPy. Texts with white space beyond ASCII or special-token marks, where those cuts
could differ, go to the tokenizer whole.
"""

from __future__ import annotations

import gc
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanlens.llm.scan import NOT_SPACE, find_words, slices, span_hashes, text_bytes

#: White space beyond ASCII, and what opens a special token.
_WHOLE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]|<\\|"
#: Distinct pieces kept in a worker; beyond, the store starts anew.
MAX_PIECES = 1_000_000
#: Pieces that go to the tokenizer together, which bounds the lists of ids it makes.
LEARNED_AT_ONCE = 50_000

#: Byte-level vocabularies write each byte as a visible character: printable Latin-1
#: characters stand for themselves, the other bytes follow from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SIGNS = {b: chr(0x100 + k) for k, b in enumerate(x for x in range(256) if x not in _VISIBLE)}
_HIDDEN = bytes(_BYTE_SIGNS)
_NO_IDS: list[int] = []


class WordEncoder:
    """Encodes text columns by the tokenizer file at ``path``.

    ``drops_space`` says that the tokenizer ignores white space and case, so that words
    alone decide the ids.
    """

    def __init__(self, path: str, drops_space: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space = drops_space
        self._merge = self.tokenizer.model.tokenize
        self._tails = {ord(x): self.tokenizer.encode(x, add_special_tokens=False).ids for x in ".,"}
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the pieces, far smaller than a dict
        self.numbers = np.zeros(0, np.int64)  # number of the piece with each hash
        self.count = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[k]: end of the ids of piece k - 1
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets of the texts in them."""
        parts, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in slices(texts):
            ids, count = self._encode(part)
            parts.append(ids)
            counts.append(count)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
        if whole.any():
            counts = np.zeros(len(texts), np.int64)
            apart = self._pieces(texts.filter(pa.array(~whole)))
            alone = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32)
                     for t in texts.filter(pa.array(whole)).to_pylist()]
            counts[~whole], counts[whole] = apart[1], [len(x) for x in alone]
            rest = np.split(apart[0], np.cumsum(apart[1])[:-1]) if len(apart[1]) else []
            rest, alone = iter(rest), iter(alone)
            return np.concatenate([next(alone) if w else next(rest) for w in whole]), counts
        return self._pieces(texts)

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.drops_space:
            words = find_words(texts, NOT_SPACE)
            data, starts, ends, first, hashes = words.data, words.starts, words.ends, words.first, words.hashes
        else:
            data, starts, ends, first, hashes = _spaced_pieces(texts)
        distinct, sample, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_PIECES:
            self._clear()
        numbers = np.full(len(distinct), -1)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            numbers = np.where(self.known[at] == distinct, self.numbers[at], -1)
        fresh = np.flatnonzero(numbers < 0)
        if len(fresh):
            raw = data.tobytes()
            for k in range(0, len(fresh), LEARNED_AT_ONCE):
                at = sample[fresh[k : k + LEARNED_AT_ONCE]]
                numbers[fresh[k : k + LEARNED_AT_ONCE]] = self._learn(
                    [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            behind = np.searchsorted(self.known, distinct[fresh])
            self.known = np.insert(self.known, behind, distinct[fresh])
            self.numbers = np.insert(self.numbers, behind, numbers[fresh])
        of_piece = numbers[place]
        begin = self.ends[of_piece]
        length = self.ends[of_piece + 1] - begin
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - before[:-1], length) + np.arange(before[-1])]
        return ids, np.diff(before[first])

    def _plain(self, piece: bytes) -> list[int] | None:
        """Ids of a piece of Latin letters, perhaps with a full stop or comma behind.

        Every tokenizer rule leaves such letters together, so the vocabulary's merges
        apply at once. Other pieces give None.
        """
        tail = self._tails.get(piece[-1], _NO_IDS)
        word = piece if tail is _NO_IDS else piece[:-1]
        if word.isalpha():
            return [t.id for t in self._merge(word.decode())] + tail
        letters = word[1:] if word[:1] == b" " else word
        if letters.isalpha():
            return [t.id for t in self._merge(_BYTE_SIGNS[0x20] + letters.decode())] + tail
        text = letters.decode()
        if not text.isalpha() or max(text) > "\xff":
            return None
        if self.drops_space:
            word = word.decode().lower().encode()
        signs = word.decode("latin-1")
        if word.translate(None, _HIDDEN) != word:
            signs = signs.translate(_BYTE_SIGNS)
        return [t.id for t in self._merge(signs)] + tail

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        gc.disable()  # a million small lists would set it off again and again
        try:
            found = [self._plain(x) for x in pieces]
        finally:
            gc.enable()
        rest = [k for k, x in enumerate(found) if x is None]
        texts = [pieces[k].decode() for k in rest]
        for k, x in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[k] = x.ids
        n, k = sum(map(len, found)), self.count
        while len(self.ids) < self.used + n:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < k + len(found) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used : self.used + n] = np.fromiter(chain.from_iterable(found), np.uint32, n)
        self.ends[k + 1 : k + 1 + len(found)] = self.used + np.cumsum([len(x) for x in found])
        self.used += n
        self.count += len(found)
        return np.arange(k, k + len(found))


def _spaced_pieces(texts: pa.Array):
    """Words with the one white-space character before them, and longer white space apart."""
    raw, offsets = text_bytes(texts)
    data = np.concatenate([raw, np.zeros(8, np.uint8)])
    space = ~NOT_SPACE[raw]
    opens = np.zeros(len(raw), bool)
    opens[1:] = space[1:] & ~space[:-1]
    opens[:-1] |= space[:-1] & ~space[1:]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    # the white space that ends a text is one piece, whatever text comes next
    last = begin[1:] - 1
    opens[last] = space[last] & ~space[np.maximum(last - 1, 0)]
    opens[begin] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(raw)) if len(starts) else starts
    return data, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends)


@lru_cache(maxsize=4)
def encoder(path: str, drops_space: bool) -> WordEncoder:
    """The worker's own encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, drops_space)
