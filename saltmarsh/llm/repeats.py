"""Remove long passages that an earlier document already holds, by recompression.

A text is rewritten in rounds into ever longer symbols. Some rounds name runs of equal neighbours, the
others name pairs whose left half is "heads" and whose right half is "tails" under the round's coin.
Names are 64-bit hashes of what they stand for, so all tasks give the same name to the same content
without exchanging a table. Whether two neighbours merge depends on them alone; so equal passages are
rewritten alike everywhere but at their ends, and the inner symbols that are certain can be read off any
passage without its surroundings. Each window of words is represented by a high-level symbol that is
certain in it. Equal windows have equal representatives, neighbouring windows mostly share theirs:
a few symbols stand for the whole text. Only windows whose symbol occurs in several documents are then
compared, by a hash of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 50
CHOICE = 4
RUN_ROUNDS = 4  # every so many rounds names runs
SKIPPED = 4  # rounds whose symbols are still too short to tell passages apart
CACHE_WORDS = 500_000
BLOCK_WORDS = 1 << 18  # words of several documents that are rewritten at once

_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


class _WordNames(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        name = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = name
        return name


_names = _WordNames()


def name_words(words: list[bytes]) -> np.ndarray:
    if len(_names) > CACHE_WORDS:
        _names.clear()
    return np.fromiter(map(_names.__getitem__, words), np.uint64, len(words))


def _merge(symbols: np.ndarray, starts: np.ndarray, fixed: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: the new symbols and where they start. ``fixed`` marks starts that never merge away."""
    if level % RUN_ROUNDS == 0:
        join = symbols[1:] == symbols[:-1]
    else:
        heads = (_mix(symbols + np.uint64(level * int(_M1) % 2**64)) >> np.uint64(63)).astype(bool)
        join = heads[:-1] & ~heads[1:]
    first = np.append(True, ~join | fixed[starts[1:]])
    at = np.flatnonzero(first)
    if level % RUN_ROUNDS == 0:
        length = np.diff(np.append(at, len(symbols))).astype(np.uint64)
        new = np.where(length > 1, _mix(symbols[at] * _M1 + length), symbols[at])
    else:
        last = np.append(at[1:], len(symbols)) - 1
        new = np.where(last > at, _mix(_mix(symbols[at] + _M1) + symbols[last] * _M3), symbols[at])
    return new, starts[at]


def representatives(symbols: np.ndarray, fixed: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window of ``symbols``, a high-level symbol that its own content makes certain.

    It is taken from the last round that leaves ``CHOICE`` certain symbols, or else from the last that
    leaves any; of several the one with the least hash is taken, which neighbouring windows agree on
    most often. ``fixed`` marks the first word of each document; windows across two documents give
    symbols of no use.
    """
    n = len(symbols)
    low, high = np.arange(n - window + 1), np.arange(window, n + 1)  # certain borders of each window
    found, windows = symbols[:n - window + 1].copy(), np.arange(n - window + 1)
    best = np.zeros(len(windows), np.int64)  # how many certain symbols the choice was made from
    starts, level = np.arange(n), 0
    while len(windows):
        symbols, starts = _merge(symbols, starts, fixed, level)
        level += 1
        is_border = np.zeros(n + 1, bool)
        is_border[starts] = is_border[n] = True
        upto, borders = np.cumsum(is_border), np.append(starts, n)
        first, end = upto[low], upto[high - 1] - 1  # strictly inside: a border's own merge is uncertain
        certain = first < end
        windows, first, end = windows[certain], first[certain], end[certain]
        count = end - first
        better = (count >= CHOICE) | (best[windows] < CHOICE)
        if level > SKIPPED and better.any():
            found[windows[better]] = symbols[_least(_mix(symbols), first[better], end[better])]
            best[windows[better]] = count[better]
        low, high = borders[first], borders[end]
    return found


def _least(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Place of the least value in each range, from a table of minima over power-of-two lengths."""
    table, width = [np.arange(len(values))], 1
    while 2 * width <= int((end - first).max()):
        a, b = table[-1][:-width], table[-1][width:]
        table.append(np.where(values[b] < values[a], b, a))
        width *= 2
    power = np.frexp((end - first).astype(float))[1] - 1
    out = first.copy()
    for n, minima in enumerate(table):
        at = power == n
        a, b = minima[first[at]], minima[end[at] - (1 << n)]
        out[at] = np.where(values[b] < values[a], b, a)
    return out


def window_hashes(names: np.ndarray, at: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A 64-bit hash of the word sequence of each window that starts at ``at``."""
    # The hash of 2k words follows from those of its halves, so few steps cover any window.
    total, covered, power = np.zeros(len(at), np.uint64), 0, _mix(names + _M1)
    length, factor = 1, int(_M2)
    while length <= window:
        if window & length:
            total = total * np.uint64(factor) + power[at + covered]
            covered += length
        power = power[:-length] * np.uint64(factor) + power[length:] if len(power) > length else power
        factor = factor * factor % 2**64
        length *= 2
    return _mix(total).view(np.int64)


Block = tuple[np.ndarray, np.ndarray, np.ndarray, list]


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Block]:
    """Whole documents in blocks: word names, document of each word, word's place in it, other columns."""
    words, firsts, docs, more = [], [], [], []

    def block() -> Block:
        sizes = np.diff([*firsts, len(words)])
        return (name_words(words), np.repeat(docs, sizes), np.arange(len(words)) - np.repeat(firsts, sizes), more)

    for batch in batches:
        for row in zip(*batch.columns):
            if not all(x.is_valid for x in row[2:]):
                continue
            found = (row[1].as_py() or "").encode("utf-8", "surrogatepass").split()
            if len(found) < window:
                continue
            firsts.append(len(words))
            words += found
            docs.append(row[0].as_py())
            more.append(row[2:])
            if len(words) >= BLOCK_WORDS:
                yield block()
                words, firsts, docs, more = [], [], [], []
    if words:
        yield block()


def _whole_windows(docs: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that lie in one document."""
    return np.flatnonzero(places[window - 1:] == places[:len(places) - window + 1] + window - 1)


def _slices(columns: dict[str, pa.Array], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    batch = pa.RecordBatch.from_pydict(columns)
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def _representatives(documents: DataFrame, window: int) -> DataFrame:
    """``(symbol, docs)``: each symbol that represents windows of a task, and the task's documents with it."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.zeros((0, 2), np.int64)]
        for names, docs, places, _ in _blocks(batches, window):
            at = _whole_windows(docs, places, window)
            symbols = representatives(names, places == 0, window).view(np.int64)[at]
            new = np.append(True, (symbols[1:] != symbols[:-1]) | (docs[at][1:] != docs[at][:-1]))
            pairs.append(np.column_stack([symbols[new], docs[at][new]]))
        found = np.concatenate(pairs)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        found = found[np.append(True, (found[1:] != found[:-1]).any(axis=1))[:len(found)]]
        first = np.flatnonzero(np.append(True, found[1:, 0] != found[:-1, 0])[:len(found)])
        ends = pa.array(np.append(first, len(found)).astype("i4"))
        yield from _slices({"symbol": pa.array(found[first, 0]),
                            "docs": pa.ListArray.from_arrays(ends, pa.array(found[:, 1].copy()))})

    return documents.mapInArrow(name, "symbol bigint, docs array<bigint>")


def _candidates(documents: DataFrame, window: int) -> DataFrame:
    """``(hash, doc_id, place)`` for the windows of ``documents`` that their ``symbols`` represent.

    ``place`` is the window's first word. A window that a lesser document of the same task holds too is
    known to be a repeat: all bits of its ``place`` are inverted, which makes it negative, and its hash is
    altered so that it meets no other; so each hash has one document a task at most.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.zeros((0, 3), np.int64)]
        for names, docs, places, more in _blocks(batches, window):
            at = _whole_windows(docs, places, window)
            symbols = representatives(names, places == 0, window).view(np.int64)[at]
            # Symbols shared by other documents only are harmless: their windows find no equal.
            shared = np.unique(np.concatenate([np.zeros(0, np.int64), *(
                np.asarray(m[0].values) for m in more if m[0].is_valid)]))
            at = at[np.isin(symbols, shared)]
            parts.append(np.column_stack([window_hashes(names, at, window), docs[at], places[at]]))
        found = np.concatenate(parts)
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        groups = np.append(True, found[1:, 0] != found[:-1, 0])[:len(found)]
        least = found[np.flatnonzero(groups)][np.cumsum(groups) - 1, 1] if len(found) else found[:, 1]
        known = found[:, 1] > least
        own = (_mix(found[:, 1].astype(np.uint64) * _M1 + found[:, 2].astype(np.uint64))).view(np.int64)
        yield from _slices({"hash": pa.array(np.where(known, own, found[:, 0])),
                            "doc_id": pa.array(found[:, 1].copy()),
                            "place": pa.array(np.where(known, ~found[:, 2], found[:, 2]).astype("i4"))})

    return documents.mapInArrow(match, "hash bigint, doc_id bigint, place int")


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, places)``: where windows start that a document with a smaller ``doc_id`` holds as well."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # A symbol or hash comes once from each task, so these windows hold a row a task at most.
    by_symbol, by_hash = Window.partitionBy("symbol"), Window.partitionBy("hash")
    shared = (_representatives(texts, window)
              .withColumn("least", F.min(F.get("docs", F.lit(0))).over(by_symbol))
              .withColumn("most", F.max(F.element_at("docs", -1)).over(by_symbol))
              .where("least < most").select("symbol", F.explode("docs").alias("doc_id"))
              .groupBy("doc_id").agg(F.collect_list("symbol").alias("symbols")))
    # A left join like the one that cuts the texts, so that one shuffle of the texts serves both.
    found = _candidates(texts.join(shared, "doc_id", "left").select("doc_id", "text", "symbols"), window)
    return (found.withColumn("least", F.min("doc_id").over(by_hash)).where("place < 0 or least < doc_id")
            .groupBy("doc_id").agg(F.collect_list(F.expr("if(place < 0, ~place, place)")).alias("places")))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the words left when passages of earlier documents are taken out.

    Words are runs of anything but ASCII white space. A word goes if it lies in a run of ``window`` words
    that also occurs in a document with a smaller ``doc_id``; occurrences are judged on the input, not on
    what is left of it. ``kept`` holds the other words, joined by single spaces. A NULL or short text
    loses nothing. ``doc_id`` must be distinct; any 64-bit integer will do. Columns other than ``doc_id``
    and ``text`` aren't read.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*batch.columns):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                kept = words
                if places.is_valid:
                    starts = np.asarray(places.values)
                    cover = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
                        starts + window, minlength=len(words) + 1)[:len(words) + 1]
                    kept = [w for w, n in zip(words, np.cumsum(cover).tolist()) if not n]
                rows.append((doc.as_py(), len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(repeated_windows(documents, window), "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
