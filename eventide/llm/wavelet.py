"""Token ids kept in wavelet-matrix files: compressed, yet searchable without unpacking.

Documents are encoded in ascending order of their ids and cut into shards, one file per shard.  A file holds
the ids of its tokens as bit planes with rank counts.  From it alone one can read any token, count a token in
any range and list where it occurs.  Spark writes the files through its own committer and reads them as binary
files, so any storage that Spark reaches will do, and a lost task is simply run again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder, tokenizer_file
from eventide.session import scratch_path
from eventide.sources.tables import read_table

MAGIC = b"WVM1"
HEADER = struct.Struct("<4sIQQI")  # magic, planes, tokens, documents, bytes of the document table
#: Bits between two rank counts.
BLOCK = 512
#: Bytes of text in one shard, on average.
SHARD_BYTES = 16_000_000
#: The id appended to every document.
END_ID = 2


class WaveletMatrix:
    """A sequence of token ids as bit planes, highest bit first.

    At each plane the sequence is dealt anew, zeros before ones, which keeps every later plane searchable by
    counting bits.
    """

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        self.counts = [_block_counts(p) for p in planes]
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        return cls(bit_planes(ids, width), len(ids))

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (at + 7) // 8], bitorder="little")
        return int(self.counts[level][block]) + int(bits[: at - block * BLOCK].sum())

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level in range(len(self.planes)):
            one = self.planes[level][at // 8] >> (at % 8) & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if one else at - ones
            token = token << 1 | int(one)
        return token

    def _narrow(self, token: int, lo: int, hi: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._rank(level, lo), self._rank(level, hi)
            one = token >> (len(self.planes) - 1 - level) & 1
            lo, hi = (self.zeros[level] + a, self.zeros[level] + b) if one else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, lo: int = 0, hi: int | None = None) -> int:
        """Occurrences of a token in a range of positions."""
        lo, hi = self._narrow(token, lo, self.size if hi is None else hi)
        return hi - lo

    def positions(self, token: int) -> list[int]:
        """All positions of a token, ascending."""
        lo, hi = self._narrow(token, 0, self.size)
        at = np.arange(lo, hi)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            one = token >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(ones)[at - self.zeros[level]] if one else np.flatnonzero(~ones)[at]
        return at.tolist()

    def ids(self) -> np.ndarray:
        """The whole sequence, read plane by plane from the lowest bit."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            dealt, out = out, np.empty_like(out)
            out[np.flatnonzero(~ones)] = dealt[: self.zeros[level]]
            out[np.flatnonzero(ones)] = dealt[self.zeros[level] :] | (1 << (len(self.planes) - 1 - level))
        return out


def bit_planes(ids: np.ndarray, width: int) -> list[np.ndarray]:
    """The planes of a wavelet matrix over ``ids``, highest bit first."""
    ids, planes = ids.astype(np.uint16 if width <= 16 else np.uint32), []
    for bit in reversed(range(width)):
        ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
        planes.append(np.packbits(ones, bitorder="little"))
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    return planes


def _block_counts(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of a plane, and in all of it at the end."""
    padded = np.zeros(-(-len(plane) * 8 // BLOCK) * BLOCK // 8, np.uint8)
    padded[: len(plane)] = plane
    per_block = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(per_block, dtype=np.uint64)])


def pack_shard(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One shard as the bytes of its file."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    table = zlib.compress(np.array([doc_ids, lengths], "<i8").tobytes(), 1)
    planes = [pa.compress(p, "zstd", asbytes=True) for p in bit_planes(ids, width)]
    sizes = struct.pack(f"<{width}Q", *map(len, planes))
    return b"".join([HEADER.pack(MAGIC, width, len(ids), len(doc_ids), len(table)), sizes, table, *planes])


def open_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their token counts and the searchable tokens of a shard file."""
    magic, width, size, n_docs, n_table = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token shard")
    sizes, at = struct.unpack_from(f"<{width}Q", data, HEADER.size), HEADER.size + 8 * width
    docs, lengths = np.frombuffer(zlib.decompress(data[at : at + n_table]), "<i8").reshape(2, n_docs)
    at, planes = at + n_table, []
    for n in sizes:
        planes.append(np.frombuffer(pa.decompress(data[at : at + n], -(-size // 8), "zstd"), np.uint8))
        at += n
    return docs, lengths, WaveletMatrix(planes, size)


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the ids to a new folder, in ascending order of ``doc_id``.

    A null or empty text is the end id alone.  Equal ``doc_id`` values stay separate documents.  An empty
    table leaves an empty folder.  Other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, lengths, found = [], [], []
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                ids = [x + end for x in encode_texts.ids(some["text"].to_pylist())]
                doc_ids += some["doc_id"].to_pylist()
                lengths += [len(x) // 4 for x in ids]
                found.append(np.frombuffer(b"".join(ids), "<u4"))
        if doc_ids:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([pack_shard(doc_ids, lengths, np.concatenate(found))],
                                                                pa.binary())})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = (
        docs.select("doc_id", "text")
        .repartitionByRange(1 + size // SHARD_BYTES, "doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, "shard binary")
    )
    # The text writer puts out a string's bytes as they are; the line feed after them is no part of the shard.
    shards.select(F.col("shard").cast("string")).write.text(folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a folder of shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is taken over its ids as little-endian
    unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                docs, lengths, tokens = open_shard(content.as_py())
                ids, ends = tokens.ids().astype("<u4"), np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(docs), docs[0])), "doc_id": pa.array(docs),
                    "start": pa.array(ends - lengths), "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array(sums, pa.int64())})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    found = files.mapInArrow(decode, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row per file
    offsets = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return found.join(offsets, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"),
                                               "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the encoded corpus, as read back from its shard files."""
    folder = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_shards(spark, folder)
