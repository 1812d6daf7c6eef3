"""Byte-level BPE by prefix dynamic programming.

For every prefix of a piece of text there is exactly one token that can end its encoding.
Storing that token per prefix gives the encoding by walking back from the end; text appended
later only adds entries, and after an edit only the entries from the edit on are computed anew.
A token may follow another if no merge across their border would have come before the merges
that built them, which is read off the two tokens' edges.

The distinct pieces of many texts are encoded together, one prefix length after the other.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from meterflow.llm import tokens

# How text is cut before merging: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 40
KNOWN_PAIRS = 300_000
PAIR_BITS = 20  # 8 MB of pairs that are looked up at once
FEW = 150  # so few pieces are quicker one by one
PORTION_CHARS = 3_000_000  # the more texts at once, the more pieces they share


def read_ranks(path: str) -> bytes:
    """The rank file (base64 token and rank per line) as it is; about 1 MB for 50,000 tokens."""
    with open(path, "rb") as file:
        return file.read()


def token_ids(ranks: bytes) -> dict[bytes, int]:
    """The id of every token in a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TokenBytes:
    """All tokens in one buffer, so that many ids are looked up at once."""

    def __init__(self, ids: dict[bytes, int]):
        tokens = dict(zip(ids.values(), ids))
        tokens = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


class Vocabulary:
    """Ranks and, per token, which smaller tokens stand at its edges until which merge."""

    def __init__(self, ranks: bytes):
        self.ids = token_ids(ranks)
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError("the vocabulary lacks some single bytes")
        self.left: dict[int, list[tuple[bytes, int]]] = {}
        self.right: dict[int, list[tuple[bytes, int]]] = {}
        self.allowed: dict[tuple[int, int], bool] = {}
        for token in sorted(self.ids, key=self.ids.get):
            self._add(token)

    def _add(self, token: bytes) -> None:
        rank = self.ids[token]
        self.left[rank], self.right[rank] = [(token, NEVER)], [(token, NEVER)]
        if len(token) > 1:
            first, second = map(self.ids.get, self._parts(token))
            self.left[rank] += [(x, min(until, rank)) for x, until in self.left[first]]
            self.right[rank] += [(x, min(until, rank)) for x, until in self.right[second]]

    def _parts(self, token: bytes) -> list[bytes]:
        """The two parts whose merge completes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ids.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranked)), key=ranked.__getitem__)
            if ranked[at] == NEVER:
                raise ValueError(f"merging never gives the token {token!r}")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, first: int, second: int) -> bool:
        known = self.allowed.get((first, second))
        if known is None:
            known = self.allowed[first, second] = not any(
                (merge := self.ids.get(a + b, NEVER)) < a_until and merge <= b_until and merge != NEVER
                for a, a_until in self.right[first] for b, b_until in self.left[second])
            if len(self.allowed) > KNOWN_PAIRS:
                self.allowed.clear()
        return known


class Prefixes:
    """One piece of text and, for each of its prefixes, the last token of its encoding."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = []  # token that ends the prefix
        self.start: list[int] = []  # where that token starts
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the piece; the entries of the earlier prefixes stay as they are."""
        ids, allowed, may_follow = self.vocabulary.ids, self.vocabulary.allowed, self.vocabulary.may_follow
        last, start, done = self.last, self.start, len(self.last)
        self.data = data = self.data + more
        before = start[-1] if start else 0
        for end in range(done + 1, len(data) + 1):
            # One token only fits, so any order finds it; most often the last one has grown.
            at, rest = before, end
            while True:
                token = ids.get(data[at:end])
                if token is not None:
                    if at == 0:
                        break
                    pair = last[at - 1], token
                    fits = allowed.get(pair)
                    if fits or fits is None and may_follow(*pair):
                        break
                at = rest = rest - 1
            last.append(token)
            start.append(at)
            before = at

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace bytes ``start`` to ``end``; only prefixes that reach into the edit are redone."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start:], self.start[start:]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end = self.start[end - 1]
        return found[::-1]


class Endings:
    """All tokens as a tree that is read from their last byte, walked for many places at once."""

    def __init__(self, tokens: TokenBytes):
        ends = tokens.starts + tokens.lengths
        node = np.zeros(len(ends), np.int64)
        edges, token = [], [np.array([-1])]
        for back in range(1, tokens.lengths.max() + 1):
            ranks = np.flatnonzero(tokens.lengths >= back)
            found, child = np.unique(node[ranks] * 256 + tokens.bytes[ends[ranks] - back], return_inverse=True)
            node[ranks] = child + sum(map(len, token))
            edges.append(found)
            token.append(np.full(len(found), -1))
            whole = tokens.lengths[ranks] == back
            token[-1][child[whole]] = ranks[whole]
        self.edges, self.token = np.concatenate(edges), np.concatenate(token)

    def longer(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The nodes one byte further to the left; some token must have that byte there."""
        return np.searchsorted(self.edges, node * 256 + byte) + 1


class Encoder:
    """Encodes whole texts; a piece that they have in common is encoded once."""

    def __init__(self, ranks: bytes):
        self.vocabulary = Vocabulary(ranks)
        self.tokens = TokenBytes(self.vocabulary.ids)
        self.decode = self.tokens.decode
        self.endings = Endings(self.tokens)
        self.pairs = np.full(1 << PAIR_BITS, -1)  # two tokens and whether the second may follow

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pair = first * len(self.tokens.lengths) + second
        slot = pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            fits = list(map(self.vocabulary.may_follow, first[new].tolist(), second[new].tolist()))
            known[new] = self.pairs[slot[new]] = pair[new] * 2 + fits
        return known & 1 == 1

    def last_tokens(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each byte of the pieces, which are in byte order, the token that ends there."""
        last = np.zeros(len(data), np.int64)
        rows, prefix = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        for end in range(lengths.max(initial=0)):
            reach = lengths[rows] > end
            rows, prefix = rows[reach], prefix[reach]
            # Neighbours that begin alike share the token.
            edge = prefix * 256 + data[starts[rows] + end]
            first = np.diff(edge, prepend=-1) != 0
            prefix = np.cumsum(first) - 1
            at = starts[rows[first]] + end
            found = np.zeros(len(at), np.int64)
            left, node = np.arange(len(at)), np.zeros(len(at), np.int64)
            for back in range(end + 1):
                node = self.endings.longer(node, data[at[left] - back])
                token = self.endings.token[node]
                fits = token >= 0
                if back < end:
                    fits[fits] = self.may_follow(last[at[left[fits]] - back - 1], token[fits])
                found[left[fits]] = token[fits]
                left, node = left[~fits], node[~fits]
                if not len(left):
                    break
            last[starts[rows] + end] = found[prefix]
        return last

    def encode_together(self, pieces: pa.Array) -> pa.ListArray:
        """Token ids of pieces in byte order."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        last = self.last_tokens(data, starts, lengths)
        rows, ends, steps = np.arange(len(starts)), starts + lengths, []
        while len(rows):
            token = last[ends[rows] - 1]
            steps.append((rows, token))
            ends[rows] -= self.tokens.lengths[token]
            rows = rows[ends[rows] > starts[rows]]
        counts = np.zeros(len(starts), np.int64)
        for rows, _ in steps:
            counts[rows] += 1
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), np.int32)
        for back, (rows, token) in enumerate(steps, 1):
            ids[ends[rows] - back] = token
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))

    def encode_singly(self, pieces: pa.Array) -> pa.ListArray:
        """The same for few or long pieces: each shares its first prefixes with the one before it."""
        prefixes, found = Prefixes(self.vocabulary), []
        for piece in pieces.to_pylist():
            shared = next((i for i, (a, b) in enumerate(zip(prefixes.data, piece)) if a != b),
                          min(len(prefixes.data), len(piece)))
            prefixes.replace(shared, len(prefixes.data), piece[shared:])
            found.append(prefixes.tokens())
        return pa.array(found, pa.list_(pa.int32()))

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Token ids of distinct pieces."""
        pieces = pieces.cast(pa.binary())
        order = pc.array_sort_indices(pieces).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()[order]
        # Beyond this length there are too few pieces to gain from one step for all.
        most = np.sort(lengths)[-FEW] if len(lengths) >= FEW else 0
        many, few = order[lengths <= most], order[lengths > most]
        found = pa.concat_arrays([self.encode_together(pieces.take(pa.array(many))),
                                  self.encode_singly(pieces.take(pa.array(few)))])
        return found.take(pa.array(np.argsort(np.concatenate([many, few]))))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for NULL and empty text."""
        pieces = [PIECES.findall(text or "") for text in texts]
        ends = np.cumsum(list(map(len, pieces)), dtype=np.int64)
        distinct = pa.array(chain.from_iterable(pieces), pa.string()).dictionary_encode()
        ids = self.encode_pieces(distinct.dictionary).take(distinct.indices)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[ends[:-1]]) if texts else []


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    """One per Python worker, kept from task to task."""
    return Encoder(ranks)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> TokenBytes:
    return TokenBytes(token_ids(ranks))


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each text, special tokens read as plain text; none for NULL and empty text."""
    return tokens.encode(text, lambda: _encoder(ranks), PORTION_CHARS)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that each list of token ids stands for; NULL for a NULL list."""
    return tokens.decode(ids, lambda: _token_bytes(ranks))


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """``ids`` of each text and the bytes ``decoded`` from them."""
    return tokens.encode_and_decode(text, lambda: _encoder(ranks), PORTION_CHARS)
