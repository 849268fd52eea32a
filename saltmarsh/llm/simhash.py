"""SimHash fingerprints, and exact groups of documents whose fingerprints nearly agree.

Fingerprints, not documents, are compared: copies share one. Two fingerprints of 64 bits that differ
in at most r bits agree in all but r of r + 6 equal slices, so they meet under one of the keys made of
any 6 slices. Six slices are at least 48 bits for r = 2, so the distinct fingerprints under one key
number 65,536 at most, whatever the data; no group can outgrow a task.

Within the keys, the comparison is bit-sliced: the bits of many fingerprints are stored as 64 vertical
planes, a shifted copy of the planes lines every fingerprint up with its neighbour at that distance in
the list, and carry-save counters add up the differing bits of 64 pairs with each machine word. A
block is abandoned as soon as all its pairs have exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import pin
from .components import smallest_reachable
from .tables import free_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
KEY_SLICES = 6
_STEP = 1 << 18  # shingles hashed at once, so a very long text needs no more memory than this
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)  # byte value x bit


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included, with A-Z in lower case."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, total, _STEP):
        count = min(_STEP, total - at)
        part = words[at:at + count + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(digest, shingles), "<u8", count)
        # How often each byte value occurs at each of the 8 byte positions, then the bits of each value.
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((2 * ones > total).ravel(), bitorder="little").view("<u8")[0])


def add_fingerprint(df: DataFrame, text_col: str = "text", out: str = "fingerprint",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of every whole text as a signed 64-bit integer; NULL counts as an empty text (0)."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py() or "", shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return df.withColumn(out, hashed(F.col(text_col)))


def _slices(radius: int) -> list[int]:
    """Masks of the 64 bits cut into ``radius + KEY_SLICES`` slices of near-equal width."""
    count = radius + KEY_SLICES
    cuts = [64 * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(value: Column, radius: int) -> Column:
    """One key for each choice of slices that two near fingerprints may agree in."""
    masks = [sum(chosen) for chosen in combinations(_slices(radius), KEY_SLICES)]
    return F.array(*[F.struct(F.lit(i).cast("short").alias("choice"),
                              value.bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)])


class BitPlanes:
    """Fingerprints stored as 64 vertical bit planes, 64 fingerprints to a machine word."""

    def __init__(self, values: np.ndarray):
        self.count = len(values)
        padded = np.zeros(-(-self.count // 64) * 64 + 64, "<u8")
        padded[:self.count] = values
        bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")

    def near(self, shift: int, radius: int) -> np.ndarray:
        """Whether each fingerprint lies within ``radius`` bits of the one ``shift`` places on."""
        words, bits = divmod(shift, 64)
        width = self.planes.shape[1] - words - 1
        here, there = self.planes[:, :width], self.planes[:, words:words + width]
        if bits:
            there = (there >> np.uint64(bits)) | (self.planes[:, words + 1:] << np.uint64(64 - bits))
        digits = [np.zeros(width, "<u8") for _ in range((radius + 1).bit_length())]
        full = np.zeros(width, "<u8")
        for n, carry in enumerate(here ^ there):
            for i, digit in enumerate(digits):  # carry-save: each digit passes its overflow on
                digits[i], carry = digit ^ carry, digit & carry
            full |= carry | self._exceeds(digits, radius)
            if n % 16 == 15 and (full == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
                break
        return np.unpackbits((~full).view(np.uint8), bitorder="little")[:self.count - shift].astype(bool)

    @staticmethod
    def _exceeds(digits: list[np.ndarray], radius: int) -> np.ndarray:
        """Bitwise ``digits > radius``."""
        more, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
        for i in reversed(range(len(digits))):
            if radius >> i & 1:
                equal = equal & digits[i]
            else:
                more, equal = more | (equal & digits[i]), equal & ~digits[i]
        return more


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def links_within(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For fingerprints sorted by group: the first member that each one is linked to, directly or not."""
    planes, parent = BitPlanes(values), np.arange(len(values))
    last = np.flatnonzero(np.append(groups[1:] != groups[:-1], True))
    reach = last[np.searchsorted(last, np.arange(len(values)))] - np.arange(len(values))
    for shift in range(1, int(reach.max(initial=0)) + 1):
        pairs = np.flatnonzero(planes.near(shift, radius) & (reach[:len(values) - shift] >= shift))
        while len(pairs):  # hook the greater root below the lesser one until all pairs agree
            a, b = parent[pairs], parent[pairs + shift]
            differ = a != b
            if not differ.any():
                break
            pairs, a, b = pairs[differ], a[differ], b[differ]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            parent = _roots(parent)
    return parent


def near_links(nodes: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(u, v)`` that connect all ``(value, node)`` rows whose values differ in few enough bits.

    The links hold every component together, but not every pair: each key yields one link for each
    member at most. ``value`` must be distinct.
    """
    members = F.sort_array(F.collect_list(F.struct("node", "value")))
    buckets = (nodes.select("node", "value", F.explode(_keys(F.col("value"), radius)).alias("key"))
               .groupBy("key").agg(members.alias("members")).where(F.size("members") > 1)
               .select(F.col("members.node").alias("nodes"), F.col("members.value").alias("values")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, values = batch.column(0), batch.column(1)
            sizes = np.diff(nodes.offsets.to_numpy())
            ids = nodes.flatten().to_numpy()
            root = links_within(values.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes),
                                radius)
            linked = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["u", "v"])

    return buckets.mapInArrow(compare, "u bigint, v bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE) -> DataFrame:
    """Per document its fingerprint (16 hex digits) and the smallest ``doc_id`` of its component.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; a component is all
    that links reach. Texts without words, NULL among them, have fingerprint zero and are linked like
    any other. Repeated ``doc_id`` values share the result of their smallest link. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    marked = pin(add_fingerprint(documents.select("doc_id", "text"), shingle_words=shingle_words)
                 .select("doc_id", "fingerprint"))
    values = pin(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = smallest_reachable(near_links(values.withColumnRenamed("fingerprint", "value"), radius))
    groups = values.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest ``doc_id`` stays.

    Rows are told apart by a key of their own, stored with them. So of repeated rows one stays, and rows
    without a ``doc_id`` are compared like any other; one of them stays if its group has no ``doc_id``.
    """
    fingerprint, row = free_name(documents, "_fingerprint"), free_name(documents, "_row")
    rows = pin(add_fingerprint(documents, out=fingerprint).withColumn(row, F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    values = pin(rows.groupBy(F.col(fingerprint).alias("value")).agg(first.alias("first")).withColumn("node", F.col("first.row")))
    found = smallest_reachable(near_links(values.select("value", "node")))
    kept = (values.join(found, "node", "left").groupBy(F.coalesce("component", "node"))
            .agg(F.min("first").alias("first")).select(F.col("first.row").alias(row)))
    return rows.join(kept, row, "left_semi").select(*documents.columns)
