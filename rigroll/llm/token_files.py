"""Token ids of whole document collections in compressed binary shards.

``write_ids`` orders documents by id, encodes each whole text with a tokenizer, appends
the end id and writes shards of at most about ``SHARD_IDS`` ids.  A shard holds

* a header: the documents' ids and lengths, the token ids in order of frequency, and the
  size and checksum of every block, with a checksum of its own;
* blocks of equal length, coded by ``id_coder`` and each decodable alone.

``read_ids`` returns the ids, ``digests`` only what is needed to compare them with their
source.  A damaged shard raises ``ValueError``.

Range partitions follow the order of documents, so shards are written in parallel, and a
lost task writes the same bytes again under the same name.

Odd input: a null text is an empty one and has the end id only.  Documents without an id
come last; those that share one follow each other in the order of their texts' hashes.
An empty table gives no shard.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigroll.llm import id_coder
from rigroll.session import stored

SHARD_IDS = 1 << 22
BLOCK_IDS = 4096
KNOWN_WORDS = 1_000_000
_MAGIC = b"IDS1"
_HEAD = "<4sQQIII"  # magic, documents, ids, distinct ids, blocks, length of a block
_SLICE = 1 << 20
_BLANK = re.compile(rb"[ \t-\r]")


class WordTokens:
    """Token ids of texts for tokenizers that drop white space, as little-endian 32-bit numbers.

    Such a tokenizer's ids of a text are those of its words in turn, so each word is
    encoded once and then looked up.  The store of words is emptied when it is full.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        ids, cuts = np.array(found.ids, "<u4"), np.searchsorted(at, begins)
        for word, a, b in zip(words, cuts, cuts[1:]):
            self.known[word] = ids[a:b].tobytes()

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return out

    def long(self, text: bytes) -> bytes:
        """Ids of one text of any length, a slice at a time."""
        out, start = [], 0
        while start < len(text):
            blank = _BLANK.search(text, start + _SLICE)
            end = blank.start() if blank else len(text)
            out += self([text[start:end]])
            start = end
        return b"".join(out)


def _slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """``texts`` in lists of about a slice's bytes."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= _SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def pack(documents: list[int | None], texts_ids: list[bytes]) -> bytes:
    """One shard with the ids of ``documents``."""
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    blocks = -(-len(ids) // BLOCK_IDS)
    length = -(-len(ids) // max(blocks, 1))
    ranks = np.zeros(blocks * length, np.uint32)
    ranks[: len(ids)] = rank[place]
    codes = id_coder.encode(ranks.reshape(blocks, length), len(distinct)) if blocks else []
    head = b"".join([
        struct.pack(_HEAD, _MAGIC, len(documents), len(ids), len(distinct), blocks, length),
        np.array([d is None for d in documents], "u1").tobytes(),
        np.array([d or 0 for d in documents], "<i8").tobytes(),
        np.array([len(t) // 4 for t in texts_ids], "<u8").tobytes(),
        distinct[order].astype("<u4").tobytes(),
        np.array([len(c) for c in codes], "<u4").tobytes(),
        np.array([zlib.crc32(c) for c in codes], "<u4").tobytes(),
    ])
    return b"".join([head, struct.pack("<I", zlib.crc32(head)), *codes])


def unpack(shard: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(documents, number of ids of each, all ids) of a shard."""
    if len(shard) < struct.calcsize(_HEAD) or shard[:4] != _MAGIC:
        raise ValueError("not a shard of token ids")
    _, documents, n_ids, distinct, blocks, length = struct.unpack_from(_HEAD, shard)
    at, parts = struct.calcsize(_HEAD), []
    for kind, n in (("u1", documents), ("<i8", documents), ("<u8", documents), ("<u4", distinct), ("<u4", blocks), ("<u4", blocks)):
        end = at + n * np.dtype(kind).itemsize
        if end + 4 > len(shard):
            raise ValueError("the shard's header is cut short")
        parts.append(np.frombuffer(shard[at:end], kind))
        at = end
    if zlib.crc32(shard[:at]) != struct.unpack_from("<I", shard, at)[0]:
        raise ValueError("the shard's header is damaged")
    missing, names, lengths, by_rank, sizes, sums = parts
    codes = []
    at += 4
    for i, (size, checksum) in enumerate(zip(sizes.tolist(), sums.tolist())):
        codes.append(shard[at : at + size])
        at += size
        if zlib.crc32(codes[-1]) != checksum:
            raise ValueError(f"block {i} of the shard is damaged")
    ranks = id_coder.decode(codes, length, distinct).ravel()[:n_ids] if blocks else np.zeros(0, np.int64)
    return [None if m else d for m, d in zip(missing.tolist(), names.tolist())], lengths.astype(np.int64), by_rank[ranks]


def write_ids(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 1, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) to ``folder``, a URI; returns a row per shard.

    ``tokenizer_json`` is the content of a tokenizer's file.  The rows say which shard
    comes where: (part, shard, file, documents, ids, bytes, start).
    """
    end = struct.pack("<I", end_id)

    def write(batches):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        encode, part, written = WordTokens(tokenizer_json), TaskContext.get().partitionId(), 0
        documents, held, size = [], [], 0

        def flush():
            nonlocal documents, held, size, written
            shard, name = pack(documents, held), f"{part:06d}-{written:06d}.ids"
            hidden = f"{base}/.writing-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(hidden) as stream:
                stream.write(shard)
            filesystem.move(hidden, f"{base}/{name}")
            row = [part, written, name, len(documents), size, len(shard)]
            documents, held, size, written = [], [], 0, written + 1
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["part", "shard", "file", "documents", "ids", "bytes"])

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for texts in _slices((t.as_py() or b"") for t in batch.column(1)):
                for found in encode(texts) if len(texts) > 1 else [encode.long(texts[0])]:
                    documents.append(next(names))
                    held.append(found + end)
                    size += len(held[-1]) // 4
                    if size >= shard_ids:
                        yield flush()
        if documents:
            yield flush()

    keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).repartitionByRange(*keys)
    receipts = stored(
        rows.sortWithinPartitions(*keys).mapInArrow(write, "part long, shard long, file string, documents long, ids long, bytes long"),
        "token-shards",
    )
    earlier = Window.unboundedPreceding, -1
    none = F.lit(0).cast("long")
    parts = receipts.groupBy("part").agg(F.sum("ids").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(*earlier)), none).alias("before")
    )
    within = F.coalesce(F.sum("ids").over(Window.partitionBy("part").orderBy("shard").rowsBetween(*earlier)), none)
    return receipts.withColumn("within", within).join(parts, "part").select(
        *receipts.columns, (F.col("before") + F.col("within")).alias("start")
    )


def _read(shards: DataFrame, folder: str, column: str, value) -> DataFrame:
    """(doc_id, start, n_tokens, <column>) of every document; ``value`` turns its ids into ``column``."""

    def read(batches):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with filesystem.open_input_stream(f"{base}/{name}") as stream:
                    documents, lengths, ids = unpack(stream.read())
                ends = np.cumsum(lengths)
                for a in range(0, len(documents), 1000):
                    some = slice(a, a + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(documents[some], pa.int64()),
                        pa.array(start + ends[some] - lengths[some]),
                        pa.array(lengths[some]),
                        pa.array([value(ids[e - n : e]) for e, n in zip(ends[some], lengths[some])]),
                    ], ["doc_id", "start", "n_tokens", column.split()[0]])

    # Round robin: a few shards to each task, whatever their names.
    tasks = min(max(shards.count(), 1), 20_000)
    return shards.select("file", "start").repartition(tasks).mapInArrow(
        read, f"doc_id long, start long, n_tokens long, {column}"
    )


def read_ids(shards: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the shards that ``write_ids`` returned."""
    return _read(shards, folder, "ids array<long>", lambda ids: ids.astype(np.int64))


def digests(shards: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): checksums of the ids as little-endian 32-bit numbers."""
    return _read(shards, folder, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
