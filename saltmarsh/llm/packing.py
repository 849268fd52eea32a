"""Pack tokenized documents into sequences of fixed capacity with next to no padding.

Every task packs the documents it reads, so nothing is shuffled and no step grows with the corpus.
A document longer than a sequence fills whole sequences first. What remains of the documents is
gathered into groups worth ``GROUP_WINDOWS`` sequences and spread over that many windows by multiway
differencing (Karmarkar and Karp): two partial partitions are merged by laying the fullest window of
one on the emptiest of the other, so that opposing imbalances cancel, until one near-equal partition
is left. A window that still exceeds the capacity gives its excess to those below it; the number of
windows rises whenever the group holds more than they can. The last tokens of a task, fewer than one
sequence, become short sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END_OF_DOCUMENT = 1
GROUP_WINDOWS = 32
CACHE_CHUNKS = 400_000  # about 90 MB a worker
LONG_CHUNK = 64

_CHUNKS = re.compile(r"\s*\S+|\s+")
_PLAIN = re.compile(r" \S+")
_ODD_SPACE = re.compile(r"[^\S \n\t\r]")
_BEYOND_LATIN = re.compile(r"[^\x00-ɏ]")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable characters by which a byte-level vocabulary writes the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Token ids of whole texts, as 4-byte little-endian integers, for a byte-level BPE vocabulary.

    No token of such a vocabulary crosses from a word into the white space after it, so a text's ids
    are those of its chunks (white space and the word behind it) one after another. Known chunks are
    looked up; the new ones of a text are encoded together. Texts or chunks with characters on which
    Unicode tables of different libraries could disagree go through the vocabulary's own library.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        alphabet = _byte_alphabet()
        special = [t["content"] for t in parsed["added_tokens"]]
        ranks = {bytes(alphabet[c] for c in word): i for word, i in parsed["model"]["vocab"].items()
                 if word not in special}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)  # tokens that begin with a space
        self.opens[[i for word, i in ranks.items() if word[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def _slow(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        plain, known = [], self.known
        for chunk in chunks:
            if _BEYOND_LATIN.search(chunk):
                known[chunk] = self._slow(chunk)
            elif _PLAIN.fullmatch(chunk):
                plain.append(chunk)
            else:
                known[chunk] = np.array(self.fast.encode_ordinary(chunk), "<u4").tobytes()
        if plain:  # each begins with its only space, so the ids show where each one begins
            ids = np.array(self.fast.encode_ordinary("".join(plain)), "<u4")
            cuts = np.append(np.flatnonzero(self.opens[ids]), len(ids)) * 4
            data, cuts = ids.tobytes(), cuts.tolist()
            known.update(zip(plain, (data[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, text: str) -> bytes:
        if _ODD_SPACE.search(text) or self.special.search(text):
            return self._slow(text)
        chunks = _CHUNKS.findall(text)
        if new := set(chunks).difference(self.known):
            self._learn(list(new))
        out = b"".join(map(self.known.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONG_CHUNK:
                del self.known[chunk]
        if len(self.known) > CACHE_CHUNKS:
            self.known.clear()
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` windows with near-equal sums; returns each window's item numbers."""
    # A partial partition holds (sum above its emptiest window, items) per window, fullest first.
    # Items are kept as nested pairs, so merging two windows copies nothing.
    blank = [(0, None)] * (windows - 1)
    heap = [(-size, n, [(size, n), *blank]) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    ticket = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x + y, i if j is None else j if i is None else (i, j)) for (x, i), (y, j) in zip(a, reversed(b))]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0]
        if least:
            merged = [(x - least, i) for x, i in merged]
        heapq.heappush(heap, (-merged[0][0], ticket, merged))
        ticket += 1

    def flat(node) -> list[int]:
        out, stack = [], [node]
        while stack:
            x = stack.pop()
            if isinstance(x, tuple):
                stack += x
            elif x is not None:
                out.append(x)
        return sorted(out)

    return [flat(items) for _, items in heap[0][2]] if heap else []


Piece = tuple[int, int, int]  # item number, first token, token count


def fill_windows(sizes: list[int], capacity: int) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens over all items, near-equal, cutting items only to level them.

    The window count is the least that can hold the items. With sizes that add up to a multiple of the
    capacity every window is exactly full.
    """
    count = -(-sum(sizes) // capacity)
    windows, excess = [], []
    for items in differencing(sizes, count) if count else []:
        pieces, room = [], capacity
        for n in items:
            take = min(sizes[n], room)
            if take:
                pieces.append((n, 0, take))
            if take < sizes[n]:
                excess.append((n, take, sizes[n] - take))
            room -= take
        windows.append((pieces, room))
    for pieces, room in windows:
        while room and excess:
            n, start, length = excess.pop()
            take = min(length, room)
            pieces.append((n, start, take))
            room -= take
            if take < length:
                excess.append((n, start + take, length - take))
    return [pieces for pieces, _ in windows]


class Packer:
    """Packs a stream of tokenized documents; yields (sequence pieces) as soon as a group is full."""

    def __init__(self, capacity: int):
        self.capacity, self.waiting, self.tokens = capacity, [], 0

    def add(self, doc: int, length: int) -> Iterator[list[Piece]]:
        whole = length - length % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc, start, self.capacity)]
        if length > whole:
            self.waiting.append((doc, whole, length - whole))
            self.tokens += length - whole
        if self.tokens >= GROUP_WINDOWS * self.capacity:
            yield from self._pack()

    def _pack(self) -> Iterator[list[Piece]]:
        """Pack full windows; the tokens left over, cut from the last items, wait for the next group."""
        spare, kept = self.tokens % self.capacity, []
        while spare:
            doc, start, length = self.waiting.pop()
            take = min(length, spare)
            kept.append((doc, start + length - take, take))
            spare -= take
            if take < length:
                self.waiting.append((doc, start, length - take))
        for window in fill_windows([x[2] for x in self.waiting], self.capacity):
            yield [(self.waiting[n][0], self.waiting[n][1] + start, length) for n, start, length in window]
        self.waiting, self.tokens = kept[::-1], sum(x[2] for x in kept)

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._pack()
        while self.tokens:
            size, window = 1 << (self.tokens.bit_length() - 1), []
            self.tokens -= size
            while size:
                doc, start, length = self.waiting.pop()
                take = min(length, size)
                window.append((doc, start, take))
                size -= take
                if take < length:
                    self.waiting.append((doc, start + take, length - take))
            yield window


COLUMNS = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


def pack_documents(df: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids followed by the end-of-document id 1; a NULL text is an empty one, so
    it is that single id. Each row says which tokens of which document (``start``, ``length``) lie
    where (``sequence_id``, ``offset``), with the CRC-32 of their ids as 4-byte little-endian integers
    and the length of the whole document. ``with_ids`` adds the ids themselves. Repeated rows are
    packed once each. ``tokenizer_path`` names a byte-level BPE definition for the ``tokenizers``
    library, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Other columns are not read.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(definition), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 33
        docs: dict[int, tuple[int, bytes]] = {}  # by position in the task, while pieces are waiting
        position, rows, ids = 0, [], []

        def place(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for n, start, length in window:
                    doc, data = docs[n]
                    part = data[4 * start:4 * (start + length)]
                    rows.append((doc, start, length, zlib.crc32(part), len(data) // 4, sequence, offset))
                    if with_ids:
                        ids.append(part)
                    offset += length
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))]
            if with_ids:
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="i4")
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                columns.append(pa.ListArray.from_arrays(pa.array(ends), values))
            rows.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays(columns, [*names, "ids"][:len(columns)])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs[position] = (doc, encoder.encode(text.as_py() or "") + end)
                place(packer.add(position, len(docs[position][1]) // 4))
                position += 1
                if len(rows) > 2000:
                    yield flush()
                    docs = {n: docs[n] for n, _, _ in packer.waiting}
        place(packer.finish())
        yield flush()

    chosen = df.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(pack, COLUMNS + (", ids array<int>" if with_ids else ""))
