"""Array-wise pre-tokenising and piece-by-piece encoding of many texts.

Byte-pair merges never cross a pre-token, so a text's ids are the ids of its
pre-tokens one after another. Pre-token borders of a whole batch are found with
array operations, and the tokenizer library encodes each distinct pre-token
once. Texts with characters outside the tables below, or with a special
string, go to the library whole.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
from tokenizers import Tokenizer

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4

# Characters below this limit have had the same class and lower case in every
# Unicode version since 5.0, and none of them changes under NFC.
TABLE_SIZE = 0x300
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0"

# Odd multipliers of a character's hash by its place in the pre-token.
WEIGHTS = np.random.default_rng(1).integers(0, 2**63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)

# Texts are encoded in slices of about this many characters, to bound memory.
SLICE_CHARS = 2_000_000
MAX_PIECES = 400_000


def _class_of(code: int) -> int:
    char = chr(code)
    if char in WHITE_SPACE:
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], OTHER)


CLASSES = np.array([_class_of(c) for c in range(TABLE_SIZE)], np.uint8)
LOWER = np.array([ord(chr(c).lower()[0]) for c in range(TABLE_SIZE)], np.uint32)
# Their lower case has two characters or lies outside the tables.
ODD_LOWER = [c for c in range(TABLE_SIZE) if len(chr(c).lower()) > 1 or LOWER[c] >= TABLE_SIZE]


def piece_starts(codes: np.ndarray, first: np.ndarray, words: bool) -> np.ndarray:
    """Mark the characters at which a pre-token starts.

    ``codes`` are the characters of all texts in a row and ``first`` marks each
    text's first one. With ``words`` white space is no part of a token and each
    digit is one; otherwise one blank joins the token that follows it.
    """
    kind = CLASSES[codes]
    space = kind == SPACE
    last = np.append(first[1:], True)
    before = np.concatenate(([0], kind[:-1]))
    start = first | (kind != before)
    if words:
        start |= kind == NUMBER
    else:
        after_blank = np.concatenate(([False], codes[:-1] == 32))
        start &= first | space | ~after_blank
        next_solid = np.append(~space[1:], False) & ~last
        start |= space & (before == SPACE) & next_solid
    quote = np.flatnonzero((codes == 39) & start & ~last)
    after = codes[quote + 1]
    short = quote[np.isin(after, [ord(c) for c in "stmd"])]
    quote = quote[~last[quote + 1]]
    pair = codes[quote + 1] * 256 + codes[quote + 2]
    long = quote[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]
    for at, size in ((short, 2), (long, 3)):
        start[at + 1] = False
        end = at + size
        start[end[end < len(start)]] = True
    return start


class PieceEncoder:
    """Encodes texts through a memory of encoded pre-tokens.

    ``encode_many`` encodes whole texts and ``encode_pieces`` distinct pre-tokens.
    ``specials`` says that the library gives strings such as ``<|endoftext|>``
    an id of their own. ``known`` holds pre-tokens that are one id.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]], words: bool = False,
                 specials: bool = True, known: dict[str, int] | None = None,
                 encode_pieces: Callable[[list[str]], list[list[int]]] | None = None):
        self.encode_many, self.words, self.specials = encode_many, words, specials
        self.encode_pieces = encode_pieces or encode_many
        self.known = known or {}
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {piece: i for i, piece in enumerate(self.known)}
        self.flat = np.fromiter(self.known.values(), np.uint32, len(self.known))
        self.start = np.arange(len(self.known), dtype=np.int64)
        self.length = np.ones(len(self.known), np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids = self.encode_pieces(pieces)
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        self.index.update(zip(pieces, range(len(self.start), len(self.start) + len(ids)), strict=True))
        self.start = np.concatenate((self.start, len(self.flat) + np.cumsum(length) - length))
        self.length = np.concatenate((self.length, length))
        self.flat = np.concatenate((self.flat, np.array([i for x in ids for i in x], np.uint32)))

    def _places(self, pieces: list[str]) -> np.ndarray:
        if len(self.index) > MAX_PIECES:
            self._forget()
        found = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(found < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(pieces[i] for i in missing)))
            found[missing] = [self.index[pieces[i]] for i in missing]
        return found

    def _places_of(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Look up each pre-token once for all its repeats, which a hash finds and a comparison confirms."""
        size = np.diff(starts, append=len(codes))
        offset = np.arange(len(codes)) - np.repeat(starts, size)
        hashes = np.add.reduceat((codes + np.uint64(1)) * WEIGHTS[offset % len(WEIGHTS)], starts)
        _, model, group = np.unique(hashes, return_index=True, return_inverse=True)
        alike = starts[model][group]
        joined = codes.tobytes().decode("utf-32-le", "surrogatepass")
        if (size[model][group] != size).any() or (codes[np.repeat(alike, size) + offset] != codes).any():
            model, group = np.arange(len(starts)), np.arange(len(starts))
        begins = starts[model]
        return self._places([joined[a:b] for a, b in zip(begins.tolist(), (begins + size[model]).tolist(), strict=True)])[group]

    def _slice(self, texts: list[str], counts_only: bool) -> list:
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        odd = (codes >= TABLE_SIZE)
        for code in ODD_LOWER:
            odd |= codes == code
        if self.specials and len(codes):
            odd[:-1] |= (codes[:-1] == ord("<")) & (codes[1:] == ord("|"))
        whole = np.unique(np.searchsorted(ends, np.flatnonzero(odd), "right")).tolist()
        out: list = [None] * len(texts)
        if whole:
            for i, ids in zip(whole, self.encode_many([texts[i] for i in whole]), strict=True):
                out[i] = len(ids) if counts_only else np.array(ids, np.uint32)
            rest = sorted(set(range(len(texts))) - set(whole))
            for i, ids in zip(rest, self._slice([texts[i] for i in rest], counts_only) if rest else [], strict=True):
                out[i] = ids
            return out
        if not len(codes):
            return [0 if counts_only else np.zeros(0, np.uint32) for _ in texts]
        begins = np.concatenate(([0], ends[:-1]))
        first = np.zeros(len(codes), bool)
        first[begins[begins < ends]] = True
        if self.words:
            codes = LOWER[codes]
        starts = np.flatnonzero(piece_starts(codes, first, self.words))
        places = self._places_of(codes, starts)
        length = self.length[places]
        total = np.concatenate(([0], np.cumsum(length)))
        cuts = total[np.searchsorted(starts, np.append(begins, len(codes)))]
        if counts_only:
            return np.diff(cuts).tolist()
        ids = self.flat[np.repeat(self.start[places] - total[:-1], length) + np.arange(total[-1])]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    def _slices(self, texts: Iterable[str | None]) -> Iterator[list[str]]:
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= SLICE_CHARS:
                yield held
                held, size = [], 0
        if held:
            yield held

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order. A null text has none."""
        for part in self._slices(texts):
            yield from self._slice(part, False)

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """The number of ids of each text, in order."""
        for part in self._slices(texts):
            yield from self._slice(part, True)


@lru_cache(2)
def tokenizer_encoder(vocabulary: bytes, words: bool, known: tuple[tuple[str, int], ...] = ()) -> PieceEncoder:
    """The encoder of one ``tokenizers`` file, kept by each Python worker for its later tasks."""
    tokenizer = Tokenizer.from_buffer(vocabulary)

    def encode_many(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        encoded = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids, owner = encoded.ids, np.array(encoded.word_ids, np.int64)
        cuts = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    return PieceEncoder(encode_many, words, known=dict(known), encode_pieces=encode_pieces)
