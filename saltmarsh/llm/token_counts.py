"""Token counts of whole texts with a SentencePiece model.

Encoding runs in Arrow functions that return lengths only: no token ever leaves the Python worker.
Texts are cut at safe boundaries. In a BPE model whose pieces hold the word mark only at their start
(or hold nothing else), and none of whose pieces holds a line feed beside another character, no merge
crosses from a word into the white space after it; so the count of a text is the sum of the counts of
its chunks, each being white space and the word behind it. Chunks repeat, so each worker remembers
the counts of those it has met, and encodes the new ones of a batch in one call. A batch holds texts
of about ``BATCH_BYTES`` bytes in total, however long or short each one is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
CACHE_CHUNKS = 600_000  # about 80 MB a worker
LONG_CHUNK = 64  # longer chunks seldom repeat and aren't remembered

_CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_MARK = "▁"  # the model writes a space this way, so both count alike


class PieceCounter:
    """Counts the pieces of texts exactly as the model's own encoder would."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        inner = any(_MARK in p.lstrip(_MARK) or ("\n" in p and len(p) > 1) for p in pieces)
        self.splittable = not inner and self.encoder.encode("a\n  b", out_type=str)[0].startswith(_MARK)

    def _encode(self, chunks: list[str]) -> list[int]:
        """Counts of chunks that stand inside a text.

        The encoder puts a word mark before what it gets. It stands for the chunk's own first space;
        before a line feed it is one piece too many.
        """
        given = [c[1:] if c[0] == " " else c for c in chunks]
        counts = map(len, self.encoder.encode(given, num_threads=1))
        return [1 if c == " " else n - (c[0] != " ") for c, n in zip(chunks, counts)]

    def counts(self, texts: Iterable[str]) -> list[int]:
        texts = list(texts)
        if not self.splittable:
            return [len(x) for x in self.encoder.encode(texts, num_threads=1)]
        if len(self.known) > CACHE_CHUNKS:
            self.known.clear()
        cut = [_CHUNKS.findall(" " + t.replace(_MARK, " ")) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        found = dict(zip(new, self._encode(new)))
        long = {c: n for c, n in found.items() if len(c) > LONG_CHUNK}
        self.known.update(found)
        out = [sum(map(self.known.__getitem__, chunks)) for chunks in cut]
        for chunk in long:
            del self.known[chunk]
        return out


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def _by_bytes(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def count_tokens(df: DataFrame, model_path: str | None = None, text_col: str = "text",
                 counts_col: str = "n_tokens") -> DataFrame:
    """Add ``counts_col``: the number of tokens of each whole text, without begin or end tokens.

    ``model_path`` names a SentencePiece model on the machine that submits the job; it is sent to the
    tasks with the function. By default it is ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. A NULL
    text counts as an empty one: 0 tokens. Strings that look like special tokens are ordinary text.
    An existing column called ``counts_col`` is replaced; every other column and row stays.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()

    @F.arrow_udf("bigint")
    def lengths(texts: pa.Array) -> pa.Array:
        counter = _counter(model)
        plain = [t or "" for t in texts.to_pylist()]
        return pa.array([n for group in _by_bytes(plain, BATCH_BYTES) for n in counter.counts(group)], pa.int64())

    return df.withColumn(counts_col, lengths(F.col(text_col)))


def document_token_counts(documents: DataFrame, limit: int = 4096, model_path: str | None = None) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether these exceed a context of ``limit``."""
    sized = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    counted = count_tokens(sized, model_path)
    return counted.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
