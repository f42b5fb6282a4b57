"""Token ids on disk as wavelet matrices.

A shard holds the ids of consecutive documents as 16 planes of bits, from the highest bit to
the lowest; below each plane the ids are parted stably by that bit. With counts of ones per
block, one shard answers three questions without unpacking its ids: which token stands at a
place, how often one occurs before a place, and where its n-th occurrence is. Each shard is
one row of one Zstandard-compressed Parquet file, so any Spark session can read it from the
shared store.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

PLANES = 16
BLOCK = 512
#: Stands for a null id in a shard; nulls sort first, as it does.
NO_ID = -(1 << 63)
SHARD_TOKENS = 1 << 20
TEXTS_AT_ONCE = 2000
SHARD_SCHEMA = "slice int, number int, n_tokens long, doc_ids array<long>, lengths array<long>, zeros array<long>, planes array<binary>, ones array<binary>"
SHARD_COLUMNS = pa.schema([
    ("slice", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())),
])


class WaveletMatrix:
    """Ids below 65,536 with access, rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.n, self.zeros, self.planes = n, zeros, [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<u4") for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        zeros, planes, ones, now = [], [], [], ids.astype(np.uint16)
        for bit in reversed(range(PLANES)):
            set_ = (now >> np.uint16(bit) & np.uint16(1)).astype(bool)
            packed = np.packbits(set_)
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.uint32) if len(packed) else np.zeros(0, np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.r_[np.uint32(0), np.cumsum(counts, dtype=np.uint32)].astype("<u4").tobytes())
            zeros.append(int(len(now) - set_.sum()))
            now = np.concatenate([now[~set_], now[set_]])
        return cls(len(ids), zeros, planes, ones)

    def _ones_before(self, plane: int, at: int) -> int:
        block = at // BLOCK
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8 : (at + 7) // 8])[: at - block * BLOCK]
        return int(self.ones[plane][block]) + int(bits.sum())

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for k in range(PLANES):
            bit, before = self._bit(k, at), self._ones_before(k, at)
            at, value = (self.zeros[k] + before if bit else at - before), value << 1 | bit
        return value

    def rank(self, token: int, at: int) -> int:
        """How often ``token`` occurs before place ``at``."""
        low, high = 0, at
        for k in range(PLANES):
            a, b = self._ones_before(k, low), self._ones_before(k, high)
            low, high = (self.zeros[k] + a, self.zeros[k] + b) if token >> (PLANES - 1 - k) & 1 else (low - a, high - b)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence, from 0; -1 if there are fewer."""
        if nth >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > nth else (middle + 1, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids, rebuilt from the lowest plane up."""
        below = np.zeros(self.n, np.uint16)
        for k in reversed(range(PLANES)):
            set_ = np.unpackbits(self.planes[k], count=self.n).view(bool)
            now = np.empty_like(below)
            now[~set_] = below[: self.zeros[k]]
            now[set_] = below[self.zeros[k] :] | np.uint16(1 << (PLANES - 1 - k))
            below = now
        return below


class WordEncoder(dict):
    """Encodes texts as the tokenizer does, remembering the ids of each piece.

    The tokenizer never joins text across a space or a line break, so texts are cut there.
    A word of plain Latin letters, which it lower-cases and takes as one piece, goes straight
    to its merge model, and so do marks behind it; every other word goes to the tokenizer.
    """

    LATIN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,!#$%&*]*)$"

    def __init__(self, tokenizer: Tokenizer, remembered: int = 400_000):
        super().__init__()
        self.tokenizer, self.model, self.remembered = tokenizer, tokenizer.model, remembered
        # The model knows letters outside ASCII by their bytes, each written as a character.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, piece: str) -> bytes:
        spelt = piece if piece.isascii() else piece.translate(self.spelling)
        self[piece] = ids = array("H", [t.id for t in self.model.tokenize(spelt)]).tobytes()
        return ids

    def plain(self, text: str) -> bytes:
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as 16-bit numbers; a null text has none."""
        if len(self) > self.remembered:
            self.clear()
        # Each different word is looked up once; its ids are then copied to all its places.
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " "), " ")
        places = words.flatten().dictionary_encode()
        letters, marks = pc.extract_regex(places.dictionary, self.LATIN).flatten()
        # By way of numpy, which makes strings faster than pyarrow's to_pylist.
        pieces = [column.to_numpy(zero_copy_only=False) for column in (places.dictionary, pc.utf8_lower(letters), marks)]
        parts = [self.plain(word) if core is None else self[core] + self[after] if after else self[core] for word, core, after in zip(*pieces)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
        which = places.indices.to_numpy()
        lengths = sizes[which]
        ends = np.r_[0, np.cumsum(lengths)]
        from_ = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths)
        ids = np.frombuffer(b"".join(parts), np.uint16)[from_ + np.arange(ends[-1])]
        bounds = ends[words.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_path: str) -> WordEncoder:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(Tokenizer.from_file(tokenizer_path))


def write_token_shards(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts in ascending order of id and write them to ``path``.

    Each document's ids end with ``end_id``; a null or empty text has only that. Shards are
    cut between documents once they reach ``shard_tokens``. Rows that share an id all stay,
    in the order of their texts. ``tokenizer_path`` must be readable on every executor.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer_path), array("H", [end_id]).tobytes()
        ids, parts, held, number, place = [], [], 0, 0, TaskContext.get().partitionId()

        def shard() -> pa.RecordBatch:
            m = WaveletMatrix.of(np.frombuffer(b"".join(parts), np.uint16))
            row = {"slice": place, "number": number, "n_tokens": m.n, "doc_ids": ids, "lengths": [len(p) // 2 for p in parts], "zeros": m.zeros, "planes": [p.tobytes() for p in m.planes], "ones": [o.tobytes() for o in m.ones]}
            return pa.RecordBatch.from_pylist([row], SHARD_COLUMNS)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, part in zip(some["_id"].to_pylist(), encoder.encode(some["_text"])):
                    ids.append(doc_id)
                    parts.append(part + end)
                    held += len(part) // 2 + 1
                    if held >= shard_tokens:
                        yield shard()
                        ids, parts, held, number = [], [], 0, number + 1
        if ids:
            yield shard()
        # The worker lives on; what Arrow keeps for reuse goes back to the machine.
        pa.default_memory_pool().release_unused()

    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("_id"), F.col(text_column).alias("_text"))
    (
        rows.repartitionByRange("_id").sortWithinPartitions("_id", "_text").mapInArrow(shards, SHARD_SCHEMA)
        .write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the store: ``doc_id``, ``start`` (ids before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit numbers."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("slice", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("slice", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = WaveletMatrix(s.n_tokens, s.zeros, s.planes, s.ones).ids().astype("<u4")
                ends = np.cumsum(s.lengths)
                starts = ends - s.lengths
                yield pd.DataFrame({"slice": s.slice, "number": s.number, "doc_id": s.doc_ids, "inside": starts, "n_tokens": s.lengths, "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    found = shards.mapInPandas(unpack, "slice int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(offsets, ["slice", "number"]).select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
