"""Byte-level BPE over a corpus: every distinct pre-token is encoded once.

Texts are cut into pre-tokens in blocks of documents.  A block numbers its
distinct pre-tokens and sends them to the task that owns their hash bucket, which
encodes each one the first time it arrives.  The ids go back to the block, where
they replace the numbers at their positions.  Decoding looks up each id in the
table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from floodsense.llm.buffers import slices, span_hashes, text_bytes
from floodsense.llm.pretokens import cuts

BLOCK_BYTES = 8 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a base64 token and its id on each line).

    The default is the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(tokens: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("pre-tokens", pat_str=r"(?s:.+)", mergeable_ranks=dict(tokens), special_tokens={})


def _pack(values: np.ndarray) -> bytes:
    """An array of counts or ids as compressed 32-bit integers, equal bytes of the integers side by side."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(pa.decompress(packed[4:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel().astype(np.int64)


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The values of all spans, one after the other."""
    ends = np.cumsum(length)
    return values[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class _Block:
    """Documents of one batch with their distinct pre-tokens, the most frequent ones first."""

    def __init__(self, keys: pa.Array, texts: pa.Array):
        self.data, self.rows = text_bytes(texts)
        self.start = cuts(self.data, self.rows)
        self.end = np.append(self.start[1:], len(self.data))
        hashes = span_hashes(self.data, self.start, self.end)
        _, first, number, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.numbers, self.first, self.hashes = place[number], first[order], hashes[first[order]]
        name = hashlib.blake2b(self.data, digest_size=8)
        name.update(self.rows.tobytes() + repr(keys.to_pylist()).encode())
        self.name = int.from_bytes(name.digest(), "little", signed=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Block]]:
    for batch in batches:
        for start, end in slices(batch.column(1), BLOCK_BYTES):
            part = batch.slice(start, end - start)
            yield part.column(0), _Block(part.column(0), part.column(1))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document as the numbers of its pre-tokens in their order."""
    for keys, block in _blocks(batches):
        cut = np.searchsorted(block.start, block.rows)
        numbers = [_pack(block.numbers[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.name] * len(keys)), keys, pa.array(numbers, pa.binary()), pa.nulls(len(keys), pa.binary()), pa.nulls(len(keys), pa.binary())],
            ["block", "key", "numbers", "lengths", "ids"],
        )


def encode(
    docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", buckets: int | None = None
) -> DataFrame:
    """(key, ids): the token ids of every text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids; rows with the same key stay separate.  docs is
    read twice, and has to give the same rows in the same order both times, as a
    stored table does.  buckets spreads the pre-tokens over the tasks; the default
    follows the session's shuffle partitions.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(tuple(ranks.items()))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            if not len(block.first):
                continue
            bucket = (block.hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            used, cut = np.unique(bucket[order], return_index=True)
            rows = []
            for b, numbers in zip(used, np.split(order, cut[1:]), strict=True):
                at = block.first[numbers]
                length = block.end[at] - block.start[at]
                words = _gather(block.data, block.start[at], length).tobytes()
                rows.append((block.name, int(b), _pack(numbers), _pack(length), len(words), pa.compress(words, "zstd", asbytes=True)))
            names = ("block", "bucket", "numbers", "lengths", "size", "words")
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(shared.value), {}
        for batch in batches:
            ids, lengths = [], []
            for packed, size, words in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                data, found, at = pa.decompress(words, size, "zstd", asbytes=True), [], 0
                for n in _unpack(packed).tolist():
                    word = data[at : at + n]
                    at += n
                    if (own := known.get(word)) is None:
                        own = known[word] = encoding.encode_ordinary(word.decode())
                    found.append(own)
                lengths.append(_pack(np.array([len(x) for x in found])))
                ids.append(_pack(np.array([i for x in found for i in x])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths), pa.array(ids)], ["block", "numbers", "lengths", "ids"])

    def reassemble(group: pa.Table) -> pa.Table:
        answer = pc.is_valid(group["ids"])
        length, start, ids, at = np.zeros(0, np.int64), np.zeros(0, np.int64), [np.zeros(0, np.int64)], 0
        for row in group.filter(answer).select(["numbers", "lengths", "ids"]).to_pylist():
            numbers, sizes = _unpack(row["numbers"]), _unpack(row["lengths"])
            if numbers.max() >= len(length):
                more = max(int(numbers.max()) + 1, 2 * len(length)) - len(length)
                length, start = np.append(length, np.full(more, -1)), np.append(start, np.zeros(more, np.int64))
            length[numbers], start[numbers] = sizes, at + np.cumsum(sizes) - sizes
            ids.append(_unpack(row["ids"]))
            at += len(ids[-1])
        every, out = np.concatenate(ids), []
        documents = group.filter(pc.invert(answer))
        for packed in documents["numbers"]:
            numbers = _unpack(packed.as_py())
            if len(numbers) and (numbers.max() >= len(length) or length[numbers].min() < 0):
                raise ValueError("the documents came in another order when they were read again; write them to a table first")
            out.append(_gather(every, start[numbers], length[numbers]).astype("<u4").tobytes())
        return pa.Table.from_arrays([documents["key"], pa.array(out, pa.binary())], [key, "ids"])

    pieces = source.mapInArrow(explode, "block long, bucket long, numbers binary, lengths binary, size long, words binary")
    answers = (
        pieces.repartition("bucket")
        .select("block", "numbers", "lengths", "size", "words")
        .mapInArrow(encode_words, "block long, numbers binary, lengths binary, ids binary")
    )
    kind = source.schema["key"].dataType
    fields = StructType([StructField("block", answers.schema["block"].dataType), StructField("key", kind)])
    fields = fields.add("numbers", "binary").add("lengths", "binary").add("ids", "binary")
    both = source.mapInArrow(_sequences, fields).unionByName(answers.withColumn("key", F.lit(None).cast(kind)))
    return both.groupBy("block").applyInArrow(reassemble, StructType([StructField(key, kind)]).add("ids", "binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", to: str = "decoded") -> DataFrame:
    """encoded with the bytes that its ids stand for; null ids have none, an unknown id is an error.

    The table of token bytes is as large as the vocabulary, so every task gets it.
    """
    tokens = sorted(ranks.items(), key=lambda pair: pair[1])
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(tokens))
    kept = [f for f in encoded.schema.fields if f.name != to]
    place = [f.name for f in kept].index(ids)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = np.zeros(shared.value[-1][1] + 1, np.int64)
        length[[rank for _, rank in shared.value]] = [len(token) for token, _ in shared.value]
        start, table = np.cumsum(length) - length, np.frombuffer(b"".join(token for token, _ in shared.value), np.uint8)
        for batch in batches:
            for first, end in slices(batch.column(place)):
                part = batch.slice(first, end - first)
                out = []
                for packed in part.column(place).to_pylist():
                    own = np.frombuffer(packed or b"", "<u4")
                    out.append(None if packed is None else _gather(table, start[own], length[own]).tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*part.schema.names, to])

    return encoded.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(look_up, StructType(kept).add(to, "binary"))
