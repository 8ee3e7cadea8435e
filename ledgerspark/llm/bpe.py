"""Byte-pair encoding and decoding of whole texts.

Texts repeat most of their words, so a block of texts is cut into distinct
words first and every distinct word is encoded once. All their symbols lie in
one array with an index from each mergeable pair to its positions. The pairs
that occur are applied in ascending rank: one step merges a pair at all its
positions and adds the pairs that this creates to the index. A created pair
always ranks after the merge that made it, which is checked when the
vocabulary is read, so each rank is visited once.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import text_blocks as tb

#: Bytes of text that are encoded together. Memory per task is about ten times this.
BLOCK_BYTES = 3 << 20
#: Words that a worker remembers from earlier blocks.
REMEMBERED = 600_000
#: How the vocabulary's tokenizer splits text without white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def spread(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of ``values`` one after another, and where each begins (with the end of the last)."""
    count = high - low
    until = np.concatenate([[0], np.cumsum(count)])
    return values[np.repeat(low - until[:-1], count) + np.arange(until[-1])], until


class PairEncoder:
    """Encodes with a word-level BPE vocabulary file of the ``tokenizers`` library whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.library = spec["model"], Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.size = 1 + max(*vocab.values(), *(x["id"] for x in spec["added_tokens"]))
        self.tokens = pa.array([self.library.id_to_token(i) or "" for i in range(self.size)])
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.last = np.array([vocab[c + suffix] for c in chars], np.int32)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.left, self.right, self.made = (np.array([vocab[x] for x in part], np.int32) for part in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        created = np.full(self.size, -1)
        created[self.made[::-1]] = np.arange(len(merges))[::-1]
        if (np.maximum(created[self.left], created[self.right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{path}: a merge comes before the merges that make its parts")
        keys = self.left.astype(np.int64) * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where it never merges."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, whose bytes lie end to end in ``data``, and the number of ids up to each word's end."""
        n = len(data)
        symbol = np.full(n + 1, -1, np.int32)
        symbol[:n] = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = n  # position n stands for no neighbour
        before[0] = before[ends[:-1]] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self.rank(symbol[places], symbol[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, low, high in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[low:high])

        add(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[(symbol[at] == self.left[rank]) & (symbol[after[at]] == self.right[rank])]
            if self.left[rank] == self.right[rank]:  # runs such as "aaa" pair up from the left
                at, runs = [], np.unique(at).tolist()
                used = -1
                for place in runs:
                    if place != used:
                        at.append(place)
                        used = after[place]
                at = np.array(at, np.int64)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbol[at], symbol[gone] = self.made[rank], -1
            after[at], before[following] = following, at
            preceding = before[at]
            add(np.concatenate([preceding[preceding < n], at[following < n]]))
        kept = symbol[:n] >= 0
        return symbol[:n][kept], np.cumsum(kept)[ends - 1]

    def pieces(self, text: str) -> list[str]:
        """What the vocabulary's tokenizer makes of text without ordinary white space, before any merge."""
        if text.isascii():
            return PIECES.findall(text.lower())
        if max(text) < "ɐ" and "İ" not in text:  # Latin letters: Python and the library agree
            return PIECES.findall(unicodedata.normalize("NFC", text).lower())
        text = self.library.normalizer.normalize_str(text)
        back = {c: b for b, c in enumerate(byte_characters())}
        return [bytes(back[c] for c in piece).decode("utf-8", "surrogateescape") for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where those of each text begin (with the end of the last)."""
        plain, counts, own = [], np.zeros(len(texts), np.int64), {}
        for i, text in enumerate(texts):
            if "<" in text and any(x in text for x in self.special):
                own[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
                continue
            found = self.pieces(text)
            counts[i] = len(found)
            plain += found
        codes: dict[str, int] = {}
        code = np.fromiter((codes.setdefault(x, len(codes)) for x in plain), np.int64, len(plain))
        raw = [x.encode("utf-8", "surrogateescape") for x in codes]
        ids, at = np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        if raw:
            merged, until = self.merge(np.frombuffer(b"".join(raw), np.uint8), np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw))))
            until = np.concatenate([[0], until])
            ids, after = spread(merged, until[code], until[code + 1])
            at = after[np.concatenate([[0], np.cumsum(counts)])]
        if own:
            parts = [own.get(i, ids[at[i] : at[i + 1]]) for i in range(len(texts))]
            ids, at = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, at


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


class WordMemory:
    """Ids of distinct words by their hash, for the blocks that one worker encodes one after another."""

    def __init__(self, path: str):
        self.encoder = encoder(path)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.low, self.high, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The entry in this memory of every word of the texts, and the number of words before each text (with the total)."""
        data, offsets = tb.text_bytes(column)
        hashes, starts, ends, first = [], [], [], [np.zeros(1, np.int64)]
        for low, high in tb.blocks(offsets):
            at = offsets[low]
            part = data[at : offsets[high]]
            s, e, f = tb.words(part, offsets[low : high + 1] - at)
            hashes.append(tb.span_hashes(part, s, e))
            starts.append(s + at)
            ends.append(e + at)
            first.append(f[1:] + first[-1][-1])
        if not hashes:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        distinct, example, entry = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.clear()
        known = np.isin(distinct, self.hashes, assume_unique=True)
        new = example[~known]
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "surrogateescape") for a, b in zip(np.concatenate(starts)[new].tolist(), np.concatenate(ends)[new].tolist(), strict=True)]
            ids, at = self.encoder.encode_words(texts)
            every = np.concatenate([self.hashes, distinct[~known]])
            order = np.argsort(every, kind="stable")
            self.low = np.concatenate([self.low, at[:-1] + len(self.ids)])[order]
            self.high = np.concatenate([self.high, at[1:] + len(self.ids)])[order]
            self.hashes, self.ids = every[order], np.concatenate([self.ids, ids])
        return np.searchsorted(self.hashes, distinct)[entry], np.concatenate(first)


@functools.lru_cache(maxsize=1)
def memory(path: str) -> WordMemory:
    return WordMemory(path)


def encoded(column: pa.Array, path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the texts end to end and where each text's begin (with the end of the last), a block of texts at a time."""
    store = memory(path)
    _, offsets = tb.text_bytes(column)
    for low, high in tb.blocks(offsets, BLOCK_BYTES):
        entries, first = store.encode(column.slice(low, high - low))
        ids, until = spread(store.ids, store.low[entries], store.high[entries])
        yield ids, until[first]


def _lists(column: pa.Array, path: str) -> Iterator[pa.Array]:
    for found, at in encoded(column, path):
        yield pa.ListArray.from_arrays(at.astype(np.int32), pa.array(found))


def _joined(ids: pa.Array, path: str) -> pa.Array:
    return pc.if_else(ids.is_valid(), pc.binary_join(pa.ListArray.from_arrays(ids.offsets, encoder(path).tokens.take(ids.values)), " "), None)


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of whole texts, without special tokens around them.

    ``vocabulary`` is a vocabulary file that every executor can read. The ids are
    those of the ``tokenizers`` library. A null or empty text has no ids; special
    tokens written out in a text get their own ids, as in the library.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _lists(batch, vocabulary)

    return ids(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """Text of token ids: the tokens joined by single spaces, special ones included, as the ``tokenizers`` library
    returns it for a vocabulary file without a decoder. Null ids give null, no ids an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _joined(batch, vocabulary)

    return texts(ids)


def round_trip(text: Column | str, vocabulary: str) -> Column:
    """``encode`` and ``decode`` in one pass: a struct of ``ids`` and ``decoded``."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in _lists(batch, vocabulary):
                yield pa.StructArray.from_arrays([ids, _joined(ids, vocabulary)], ["ids", "decoded"])

    return both(text)
