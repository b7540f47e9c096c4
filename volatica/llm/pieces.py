"""Encoding with a SentencePiece BPE vocabulary under seeded merge dropout, and decoding.

Plain BPE keeps an agenda of candidate merges and always takes the best-scored one. Here, a candidate that is taken from
the agenda is skipped if a hash of seed, variant, word and place says so. The same merge may then happen in one word and not in
another, or at one place of a word only. Another key gives another segmentation of the same text, the same key always
the same one, and all of them decode to the text.

No piece goes on after a blank, so the words of a batch, each with the blanks before it, have agendas of their own. Those of all new
words advance together, one candidate per word at a time.
"""

from __future__ import annotations

import functools
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BLANK = "▁"
#: Blanks with the word after them, or a line end, which no merge crosses.
WORD = re.compile(" *[^ \n]+| +|\n")
#: In place of a piece: a character without one, and a place that has none of its own.
NONE, GONE = -1, -2
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Characters beyond which a word's agenda is a heap of its own, words encoded at once, and words remembered.
LONG, TOGETHER, REMEMBERED = 48, 10_000, 300_000


def cut_words(text: str) -> list[str]:
    """The parts of a text that ``WORD`` matches."""
    if "  " in text or "\0" in text:
        return WORD.findall(text)
    # With single blanks only, splitting finds the same parts in a fraction of the time.
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace("\0\0", "\0").strip("\0").split("\0")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _spread(pairs: np.ndarray) -> np.ndarray:
    return pairs.view(np.uint64) * SPREAD


class Merges:
    """The vocabulary as tables: a piece for each character, and the rank of the merge of each pair of pieces, the best first."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = own.get_piece_size()  # also the rank of pairs without a merge
        pieces = {own.id_to_piece(i): i for i in range(self.size) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.of_char = np.full(0x110000, NONE, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        # The blank's own mark in a text is written as bytes, else it would decode as a blank.
        self.of_char[ord(" ")], self.of_char[ord(BLANK)] = self.of_char[ord(BLANK)], NONE
        self.ranked = np.array(sorted(pieces.values(), key=lambda i: (-own.get_score(i), i)), np.int32)
        rank = dict(zip(self.ranked.tolist(), range(self.size)))
        self._place({(pieces[p[:k]], pieces[p[k:]]): rank[i] for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces})

    def _place(self, ranks: dict[tuple[int, int], int]) -> None:
        """Give each pair a place of its own in a hash table: groups of pairs try one shift after another, large groups first."""
        pairs = self._pair(*np.array([*ranks], np.int64).reshape(-1, 2).T)
        bits = max(len(ranks), 8).bit_length() + 1
        self.to_group, self.to_place = np.uint64(64 - bits + 3), np.uint64(64 - bits)
        self.shifts = np.zeros(1 << (bits - 3), np.uint64)
        self.pairs, self.ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, self.size, np.int32)
        groups: dict[int, list[int]] = {}
        for k, group in enumerate((_spread(pairs) >> self.to_group).tolist()):
            groups.setdefault(group, []).append(k)
        taken, numbers = bytearray(1 << bits), _spread(pairs).tolist()
        for group, own in sorted(groups.items(), key=lambda x: -len(x[1])):
            shift = 0
            while True:
                found = {((numbers[k] ^ shift) * int(SPREAD) % 2**64) >> int(self.to_place) for k in own}
                if len(found) == len(own) and not any(taken[x] for x in found):
                    break
                shift += 1
            self.shifts[group] = shift
            for x in found:
                taken[x] = 1
        places = self._places(pairs)
        self.pairs[places], self.ranks[places] = pairs, list(ranks.values())

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """One number for each pair; none with ``NONE`` or ``GONE`` equals that of two pieces."""
        return left * np.int64(self.size + 2) + right

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        number = _spread(pairs)
        return (((number ^ self.shifts[number >> self.to_group]) * SPREAD) >> self.to_place).view(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``size``."""
        pairs = self._pair(left, right)
        at = self._places(pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], np.int32(self.size))

    def written(self, pieces: list[int], chars: list[int]) -> bytes:
        """Ids as 32-bit numbers; a character without a piece becomes its bytes."""
        ids = [x for i, c in zip(pieces, chars) for x in ([i] if i >= 0 else [self.bytes[b] for b in chr(c).encode("utf-8", "replace")])]
        return np.array(ids, np.int32).tobytes()


def skipped(key: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the keyed hash skips the merge into ``piece`` of the characters from ``start`` to ``end``."""
    place = start * np.int64(1_000_003) + end * np.int64(7_919) + piece * np.int64(2_654_435_761)
    return (_mixed(key ^ _mixed(place.astype(np.uint64))) >> np.uint64(32)).astype(np.float64) < dropout * 2.0**32


def word_keys(words: list[str], sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """A hash of each word, of ``sizes`` characters, and its key."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(start, sizes)
    return _mixed(np.add.reduceat(_mixed(codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), start) ^ chosen)


def merged_alone(merges: Merges, word: str, key: np.uint64, dropout: float) -> bytes:
    """Ids of one word by a plain agenda."""
    chars = [ord(c) for c in word]
    pieces, n = [int(merges.of_char[c]) for c in chars], len(word)
    after, before, agenda = list(range(1, n + 1)), list(range(-1, n - 1)), []
    one = lambda x: np.array([x], np.int64)

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < n and (rank := int(merges.merge(one(pieces[i]), one(pieces[j]))[0])) < merges.size:
            heapq.heappush(agenda, (rank, i, j, pieces[i], pieces[j]))

    for i in range(n - 1):
        offer(i, i + 1)
    while agenda:
        rank, i, j, left, right = heapq.heappop(agenda)
        if pieces[i] != left or after[i] != j or pieces[j] != right:
            continue  # one of the two has changed
        end, m = after[j], int(merges.ranked[rank])
        if skipped(np.array([key]), one(i), one(end), one(m), dropout)[0]:
            continue
        pieces[i], pieces[j], after[i] = m, GONE, end
        if end < n:
            before[end] = i
        offer(before[i], i)
        offer(i, end)
    left = [i for i in range(n) if pieces[i] != GONE]
    return merges.written([pieces[i] for i in left], [chars[i] for i in left])


def merged_together(merges: Merges, words: list[str], keys: np.ndarray, dropout: float) -> list[bytes]:
    """Ids of words of similar length: all agendas advance together, in the order that each would have alone.

    Each word is a column, so that the best candidates of all words are found at once. A candidate stands at its left
    piece as rank and place in one number. The last row belongs to no word: it ends the longest one and also stands before each first piece.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    n, width = len(words), int(sizes.max()) + 1
    inside = np.arange(width) < sizes[:, None]
    chars = np.zeros((n, width), np.uint32)
    chars[inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    pieces = np.where(inside, merges.of_char[chars], GONE).T.ravel()
    place = np.repeat(np.arange(width, dtype=np.int32), n)
    after, before = place + 1, (place - 1) % width
    none = merges.size * width
    agenda = np.full(n * width, none, np.int32)
    agenda[:-n] = merges.merge(pieces[:-n], pieces[n:]) * width + place[:-n]
    while True:
        best = agenda.reshape(width, n).min(axis=0)
        word = np.flatnonzero(best < none)
        if not len(word):
            break
        rank, i = np.divmod(best[word], width)
        m, left = merges.ranked[rank], i * n + word
        right = after[left] * n + word
        end = after[right]
        agenda[left] = none
        taken = np.flatnonzero(~skipped(keys[word], i, end, m, dropout))
        word, i, m, left, right, end = word[taken], i[taken], m[taken], left[taken], right[taken], end[taken]
        pieces[left], pieces[right], agenda[right], after[left] = m, GONE, none, end
        following = end * n + word
        before[following] = i
        agenda[left] = merges.merge(m, pieces[following]) * width + i
        i = before[left]
        left = i * n + word
        agenda[left] = merges.merge(pieces[left], m) * width + i
    pieces = pieces.reshape(width, n).T.copy()
    kept = pieces != GONE
    ids, ends = pieces[kept].astype(np.int32).tobytes(), 4 * np.cumsum(kept.sum(axis=1))
    out = [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    for k in np.flatnonzero((pieces == NONE).any(axis=1)).tolist():
        out[k] = merges.written(pieces[k, kept[k]].tolist(), chars[k, kept[k]].tolist())
    return out


class Encoder:
    """Encodes texts under merge dropout and remembers words."""

    def __init__(self, model: bytes, seed: int, dropout: float):
        self.merges, self.seed, self.dropout = Merges(model), seed, dropout
        self.known: dict[int, dict[str, bytes]] = {}
        self.last: tuple[pa.Array, pa.Array, pa.Array] | None = None

    def learn(self, new: dict[int, list[str]]) -> None:
        """Encode the new words of each variant and remember them."""
        words, counts = [w for own in new.values() for w in own], [len(own) for own in new.values()]
        chosen = np.repeat(np.array(list(new), np.uint64), counts) + (np.uint64(self.seed % 2**32) << np.uint64(32)) + np.uint64(1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        keys, order, found = word_keys(words, sizes, _mixed(chosen)), np.argsort(sizes, kind="stable"), np.empty(len(words), object)
        ordered, start = sizes[order], 0
        while start < len(words):
            size = ordered[start]
            end = min(start + TOGETHER, int(np.searchsorted(ordered, size + size // 4, "right"))) if size <= LONG else start + 1
            own = order[start:end]
            if size <= LONG:
                found[own] = merged_together(self.merges, [words[k] for k in own.tolist()], keys[own], self.dropout)
            else:
                found[own[0]] = merged_alone(self.merges, words[own[0]], keys[own[0]], self.dropout)
            start = end
        ends = np.cumsum(counts).tolist()
        for (variant, own), end in zip(new.items(), ends):
            self.known.setdefault(variant, {}).update(zip(own, found[end - len(own) : end].tolist()))

    def encode(self, texts: list[str], variants: list[int]) -> list[np.ndarray]:
        """Piece ids of each text; encoding puts a blank before a text, which decoding takes away."""
        cut = [cut_words(" " + text) if text else [] for text in texts]
        if sum(map(len, self.known.values())) > REMEMBERED:
            self.known.clear()
        used: dict[int, set[str]] = {}
        for variant, words in zip(variants, cut):
            used.setdefault(variant, set()).update(words)
        new = {v: own for v, words in used.items() if (own := list(words.difference(self.known.setdefault(v, {}))))}
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.known[v].__getitem__, words)) if words else b"", np.int32) for v, words in zip(variants, cut)]

    def encode_batch(self, texts: pa.Array, variants: pa.Array) -> pa.Array:
        """Piece ids of a batch of texts; null stays null.

        A query that uses the ids twice, such as to return and to decode them, asks for each batch twice in a row: the
        second time gets the ids of the first.
        """
        if self.last and self.last[0].equals(texts) and self.last[1].equals(variants):
            return self.last[2]
        self.last, found, at = None, [], 0
        # A few texts at a time, as their words take many times the texts' size.
        sizes = np.cumsum([len(x.as_buffer() or b"") for x in texts]) // (1 << 21) if len(texts) else np.zeros(0)
        while at < len(texts):
            end = int(np.searchsorted(sizes, sizes[at], "right"))
            part = texts.slice(at, end - at).to_pylist()
            ids = self.encode([x or "" for x in part], variants.slice(at, end - at).to_pylist())
            found += [None if x is None else y for x, y in zip(part, ids)]
            at = end
        self.last = texts, variants, pa.array(found, pa.list_(pa.int32()))
        return self.last[2]


@functools.lru_cache(maxsize=4)
def _encoder(model: bytes, seed: int, dropout: float) -> Encoder:
    return Encoder(model, seed, dropout)


class Decoder:
    """Joins what the pieces stand for; the stock decoder takes arrays with control ids or broken characters."""

    def __init__(self, model: bytes):
        self.own = own = sentencepiece.SentencePieceProcessor(model_proto=model)
        kept = [i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self.written = {i: bytes([int(p[3:5], 16)]) if own.is_byte(i) else p.replace(BLANK, " ").encode() for i in kept for p in [own.id_to_piece(i)]}
        self.written.pop(own.piece_to_id("<0x20>"), None)  # at the start of a text, this blank stays
        self.drops_blank = own.decode([own.piece_to_id(BLANK)]) == ""

    def decode(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self.written.__getitem__, ids)).decode()
        except (KeyError, UnicodeDecodeError):
            return self.own.decode(ids)
        return text[1:] if self.drops_blank and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def _decoder(model: bytes) -> Decoder:
    return Decoder(model)


def read_model(path: str) -> bytes:
    """The vocabulary file, to be sent along with the tasks."""
    with open(os.fspath(path), "rb") as file:
        return file.read()


def encode(text: Column, key: Column, model: bytes, seed: int = 0, dropout: float = 0.1, variants: int = 16) -> Column:
    """``array<int>`` of piece ids of each whole text; null stays null, an empty text has no ids.

    ``key`` (such as the document id) chooses one of ``variants``; equal inputs always give equal ids, repeated rows among
    them. ``dropout`` is the share of candidate merges that are skipped; 0 gives the plain encoding.
    """

    @arrow_udf("array<int>")
    def pieces(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        return _encoder(model, seed, dropout).encode_batch(texts, chosen)

    return pieces(text, F.pmod(F.xxhash64(key), F.lit(variants)).cast("int"))


def decode(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null stays null."""

    @arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        decoder = _decoder(model)
        # Row by row: a batch's ids as Python numbers would take ten times their size.
        return pa.array([decoder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in rows], pa.string())

    return texts(ids)
