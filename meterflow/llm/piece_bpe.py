"""SentencePiece BPE by merge rounds on flat arrays.

All distinct words of many texts lie behind each other in one array of symbols.  In a round each
word merges its best-ranked pair, the leftmost of equal ones, all words at once; words without a
pair are taken out, until none is left.  In words longer than any piece can reach, every pair
that is the best as far as a piece reaches on both sides merges in the same round, which gives the
same pieces: what happens further away cannot touch it.

Models must be of the BPE kind with byte fallback, keep white space as it is and put a space in
front; the constructor checks that with a sample.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import Column

from meterflow.llm import tokens
from meterflow.llm.hashing import Ranges, mixed, spread

SPACE = "▁"  # stands for a space in pieces
UNLISTED = 1 << 24  # symbols from here on are characters that are no piece
NEVER = np.int64(1) << 62
KNOWN_IDS = 2_000_000
SAMPLE = "  Ab ﬁ\té\U0001f600  ▁c\n x"


def read_model(path: str) -> bytes:
    """The model file as it is; about 0.5 MB for 32,000 pieces."""
    with open(path, "rb") as file:
        return file.read()


def _window_least(keys: np.ndarray, reach: int) -> np.ndarray:
    """The least key among each one's ``reach`` neighbours on both sides and itself."""
    least, width = np.concatenate([np.full(reach, NEVER), keys, np.full(reach, NEVER)]), 1
    while width < 2 * reach + 1:
        step = min(width, 2 * reach + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


class Pieces:
    """A model's pieces, and which two symbols merge into which piece at which rank."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text: list[bytes] = []
        self.bytes = np.zeros(256, np.int64)
        known: dict[str, int] = {}
        for k in range(library.get_piece_size()):
            piece = library.id_to_piece(k)
            if library.is_byte(k):
                self.bytes[int(piece[1:-1], 16)] = k
                self.text.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(k) or library.is_unknown(k):
                self.text.append(b"" if library.is_control(k) else b" \xe2\x81\x87 ")
            else:
                known[piece] = k
                self.text.append(piece.replace(SPACE, " ").encode())
        self.spaced = {k for piece, k in known.items() if piece[0] == SPACE}
        self.symbols = np.arange(0x110000) + UNLISTED
        for piece, k in known.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = k
        self.longest = max(map(len, known))
        self.words_end_at_spaces = not any(a != SPACE and b == SPACE for p in known for a, b in zip(p, p[1:]))
        scores = np.unique([-library.get_score(k) for k in known.values()])
        listed = {**{c: UNLISTED + ord(c) for piece in known for c in piece}, **known}
        pairs = sorted((listed[piece[:cut]] << 32 | listed[piece[cut:]], k) for piece, k in known.items()
                       for cut in range(1, len(piece)) if piece[:cut] in listed and piece[cut:] in listed)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.ranks = np.searchsorted(scores, [-library.get_score(int(k)) for k in self.merged]).astype(np.int64)
        self.lengths = np.array(list(map(len, self.text)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.buffer = np.frombuffer(b"".join(self.text), np.uint8)
        self.block = 0
        self._forget()
        self.block = self._repeating_spaces()
        if self.encode([SAMPLE])[0].tolist() != library.encode(SAMPLE):
            raise ValueError("the model is of another kind than BPE with byte fallback and unchanged white space")

    def _repeating_spaces(self) -> int:
        """Length of the piece that long runs of spaces repeat from their start on; 0 if there is none."""
        runs = [self.encode([" " * k])[0].tolist() for k in range(1, 4 * self.longest)]
        size = int(self.lengths[runs[-1][0]])
        same = all(longer == runs[-1][:1] + shorter for shorter, longer in zip(runs[1:], runs[size + 1:]))
        return size if same and size > 1 else 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the pair in ``ranks`` and ``merged``, and whether there is one."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return at, self.pairs[at] == wanted

    def _keys(self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and place of the pairs (``left``, ``right``); NEVER where the two do not merge."""
        at, found = self._look_up(symbols[left], symbols[right])
        return np.where(found, self.ranks[at] << 36 | left, NEVER)

    def _chosen(self, keys: np.ndarray, starts: np.ndarray, symbols: np.ndarray, far: bool) -> np.ndarray:
        """Places whose pair merges in this round."""
        if not far:
            least = np.minimum.reduceat(keys, starts)
            return least[least < NEVER] & (1 << 36) - 1
        ranks = np.where(keys < NEVER, keys >> 36, NEVER)
        best = np.flatnonzero((ranks == _window_least(ranks, self.longest)) & (keys < NEVER))
        gap = np.diff(best, prepend=-NEVER)
        # Equal pairs close to each other form a row.  It counts if no equal pair stands shortly before it.
        row = np.cumsum(gap > self.longest) - 1
        first = best[gap > self.longest]
        leads = keys[first] == _window_least(keys, self.longest)[first]
        touching = np.flatnonzero(gap > 1)  # in "aaaa" every second pair merges
        number = np.arange(len(best)) - np.repeat(touching, np.diff(np.append(touching, len(best))))
        taken = leads[row] & (number % 2 == 0)
        chosen, row = best[taken], row[taken]
        if len(chosen) == np.count_nonzero(leads):
            return chosen
        # Merging goes on along a row until a new pair is as good as those of the row.
        piece = self.merged[self._look_up(symbols[chosen], symbols[chosen + 1])[0]]
        before = np.where(np.diff(chosen, prepend=-2) == 2, np.append(0, piece[:-1]), symbols[chosen - 1])
        after = symbols[np.minimum(chosen + 2, len(symbols) - 1)]
        better = np.zeros(len(chosen), bool)
        for left, right in ((before, piece), (piece, after)):
            at, found = self._look_up(left, right)
            better |= found & (self.ranks[at] <= ranks[chosen])
        stops = np.cumsum(better) - better
        return chosen[stops == stops[np.searchsorted(row, row)]]

    def _merged(self, symbols: np.ndarray, sizes: np.ndarray, far: bool) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words after their last merge, and how many each word has."""
        word, done_words, done_symbols = np.arange(len(sizes)), [], []
        counts = np.zeros(len(sizes), np.int64)
        ends = np.cumsum(sizes)
        keys = np.full(len(symbols), NEVER)
        inner = np.ones(len(symbols), bool)
        inner[ends - 1] = False
        inner = np.flatnonzero(inner)
        keys[inner] = self._keys(symbols, inner, inner + 1)
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            active = np.minimum.reduceat(keys, starts) < NEVER
            if not active.all():
                gone = np.repeat(~active, sizes)
                done_words.append(np.repeat(word[~active], sizes[~active]))
                done_symbols.append(symbols[gone])
                counts[word[~active]] = sizes[~active]
                symbols, keys, word, sizes = symbols[~gone], keys[~gone], word[active], sizes[active]
                starts = np.cumsum(sizes) - sizes
                keys = np.where(keys < NEVER, keys >> 36 << 36 | np.arange(len(keys)), NEVER)
                if not len(sizes):
                    break
            at = self._chosen(keys, starts, symbols, far)
            owner = np.searchsorted(starts, at, "right") - 1
            symbols[at] = self.merged[self._look_up(symbols[at], symbols[at + 1])[0]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            at = at - np.searchsorted(np.sort(at), at)  # places after the merged symbols are gone
            symbols, keys = symbols[kept], keys[kept]
            keys = np.where(keys < NEVER, keys >> 36 << 36 | np.arange(len(keys)), NEVER)
            first = np.zeros(len(symbols) + 1, bool)
            first[np.cumsum(sizes)] = first[0] = True
            keys[at] = NEVER
            left = np.unique(np.concatenate([at[~first[at]] - 1, at[~first[at + 1]]]))
            keys[left] = self._keys(symbols, left, left + 1)
        if not done_words:
            return symbols, counts
        return np.concatenate(done_symbols)[np.argsort(np.concatenate(done_words), kind="stable")], counts

    def _tokens(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the symbols, characters that are no piece as their UTF-8 bytes."""
        other = np.flatnonzero(symbols >= UNLISTED)
        if not len(other):
            return symbols, counts
        points = symbols[other] - UNLISTED
        sizes = np.ones(len(symbols), np.int64)
        sizes[other] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(symbols, sizes)
        data = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[ids >= UNLISTED] = self.bytes[data]
        return ids, np.add.reduceat(sizes, np.cumsum(counts) - counts)

    def _forget(self) -> None:
        """Start anew with remembered words; the last entry is none."""
        self.words, self.ids = np.full(1, 2**64 - 1, np.uint64), np.empty(0, np.int32)
        self.begins = self.counts = np.zeros(1, np.int64)

    def _learn(self, words: np.ndarray, points: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        """Add the ids of new words, given by hash and by where they stand in ``points``."""
        far = length > self.longest
        order = np.argsort(far, kind="stable")
        ids, counts = [self.ids], []
        for group, is_far in ((order[:len(order) - far.sum()], False), (order[len(order) - far.sum():], True)):
            if len(group):
                symbols = self.symbols[points[spread(start[group], length[group])]]
                found, n = self._tokens(*self._merged(symbols, length[group], is_far))
                ids.append(found.astype(np.int32))
                counts.append(n)
        n = np.concatenate(counts)
        words = np.concatenate([self.words, words[order]])
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(n) - n])
        sort = np.argsort(words, kind="stable")
        self.words, self.begins = words[sort], begins[sort]
        self.counts, self.ids = np.concatenate([self.counts, n])[sort], np.concatenate(ids)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text, without begin or end ids; none for NULL and empty text."""
        sizes = np.array([len(text) + 1 if text else 0 for text in texts], np.int64)
        joined = "".join([SPACE + text for text in texts if text])
        if not joined:
            return [np.empty(0, np.int32) for _ in texts]
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        points[points == 0x20] = ord(SPACE)
        space = points == ord(SPACE)
        first = np.zeros(len(points), bool)
        if self.words_end_at_spaces:
            first[1:] = space[1:] & ~space[:-1]
        ends = np.cumsum(sizes)
        first[(ends - sizes)[sizes > 0]] = True
        if self.block:
            self._cut_spaces(space, first)
        start = np.flatnonzero(first)
        length = np.diff(np.append(start, len(points)))
        hashes = Ranges(mixed(points.astype(np.uint64) + np.uint64(1)) | np.uint64(1)).hashes(start, start + length)
        words, sample, same = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > KNOWN_IDS or len(self.words) > KNOWN_IDS:
            self._forget()
        new = self.words[np.searchsorted(self.words[:-1], words)] != words
        if new.any():
            self._learn(words[new], points, start[sample[new]], length[sample[new]])
        at = np.searchsorted(self.words, words)[same]
        counts = self.counts[at]
        flat = self.ids[spread(self.begins[at], counts)]
        before = np.append(0, np.cumsum(counts))
        cuts = before[np.searchsorted(start, np.append(0, ends))]
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def _cut_spaces(self, space: np.ndarray, first: np.ndarray) -> None:
        """Cut long runs of spaces into the blocks that merging would give, which bounds the rounds."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], space, [False]])))
        begins = np.flatnonzero(first)
        begin, end = edges[::2], edges[1::2]
        long = end - begin > 4 * self.longest
        for a, b in zip(begin[long], end[long]):
            inner = begins[np.searchsorted(begins, a, "right"):np.searchsorted(begins, b)]
            for x, y in zip([a, *inner], [*inner, b]):
                first[x:max(x, y - 2 * self.longest):self.block] = True

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8; broken sequences give one replacement character a byte."""
        parts = np.split(ids, np.flatnonzero(self.lengths[ids] == 0))  # control pieces also end a byte sequence
        lengths = [self.lengths[part] for part in parts]
        data = [self.buffer[spread(self.starts[part], n)].tobytes() for part, n in zip(parts, lengths)]
        text = b"".join(part.decode(errors="one mark a byte").encode() for part in data)
        return text[1:] if next((k for k in ids if self.lengths[k]), None) in self.spaced else text


codecs.register_error("one mark a byte", lambda error: ("\ufffd", error.start + 1))


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    """One per Python worker, kept from task to task."""
    return Pieces(model)


def encode(text: Column, model: bytes) -> Column:
    """Token ids of each text, control pieces read as plain text; none for NULL and empty text."""
    return tokens.encode(text, lambda: _pieces(model))


def decode(ids: Column, model: bytes) -> Column:
    """The UTF-8 bytes of the text that each list of ids stands for; NULL for a NULL list."""
    return tokens.decode(ids, lambda: _pieces(model))


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``ids`` of each text and the UTF-8 bytes ``decoded`` from them."""
    return tokens.encode_and_decode(text, lambda: _pieces(model))
