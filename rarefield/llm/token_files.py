"""Token files with keyed access.

``write_token_files`` appends the packed token ids of all documents to plain
binary files (little-endian unsigned integers of 16 or 32 bits, nothing else) in key
order, and writes an index beside them.  The index is a minimal perfect hash:
it maps each of n keys to its own slot from 0 to n-1, where the file, offset and
length of the document's ids lie, together with a fingerprint of the key that
turns unknown keys away.  A lookup costs a constant number of steps, whatever
the number of documents, and the keys themselves are not stored.

The index is cut into buckets of about ``BUCKET_KEYS`` keys by a hash of the key.
Every bucket is built in its own small group and stored as one row.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from rarefield.llm.text import mix
from rarefield.session import broadcast_if_small, work_dir
from rarefield.sources.tables import table

BUCKET_KEYS = 4096
#: About as many words' ids are remembered by a worker, and texts are encoded in lots of this size.
KNOWN_WORDS = 300_000
TEXT_BYTES = 1 << 20
#: Words that the tokenizer's normaliser and split pattern leave as they are.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: Ids of one stretch of a file are read by one task, in order.
STRETCH = 1 << 22
_LEVELS = 64


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer must drop white space, never join what stands on both sides of
    it, and mark the last token of a word by a suffix.  Words of small Latin letters
    need no normalising or splitting, so they go to the merges directly, all in one
    text; the suffix tells their ids apart.
    """

    def __init__(self, rules: bytes, end_id: int, kind: str) -> None:
        self.full = Tokenizer.from_str(rules.decode())
        self.full.encode_special_tokens = True  # their names in a text are ordinary text
        self.plain = Tokenizer.from_str(rules.decode())
        self.plain.normalizer = None
        self.plain.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = self.plain.model.end_of_word_suffix
        self.last = np.zeros(self.plain.get_vocab_size(), bool)
        self.last[[i for token, i in self.plain.get_vocab().items() if token.endswith(suffix)]] = True
        self.kind, self.end = kind, np.array([end_id], kind).tobytes()
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words; a stop or comma after a letter is a word of its own."""
        new = {word for word in words if word not in self.known}
        ended = {word for word in new if word[-1:] in (".", ",") and word[-2:-1].isalpha()}
        new = (new - ended) | {word[:-1] for word in ended} | {".", ","}
        plain = [word for word in new if _PLAIN.fullmatch(word)]
        (found,) = self.plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
        ids = np.array(found.ids, self.kind)
        ends = ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist()
        packed = ids.tobytes()
        self.known.update(
            (word, packed[start:end]) for word, start, end in zip(plain, [0, *ends], ends)
        )
        other = list(new.difference(plain))
        for word, found in zip(other, self.full.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of UTF-8 texts, each with the end id."""
        split = [text.lower().decode().replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]


@lru_cache(maxsize=1)
def _encoder(rules: bytes, end_id: int, kind: str) -> WordEncoder:
    """A Python worker keeps its encoder, with the words it knows, for its next task."""
    return WordEncoder(rules, end_id, kind)


def word_packer(
    spark: SparkSession, tokenizer_file: str, end_id: int, kind: str = "<u4"
) -> Callable[[pa.Array], pa.Array]:
    """Function from an Arrow array of texts to their packed ids of numpy type ``kind``, the end id last.

    It runs in tasks.  A null text counts as empty.  The driver reads the file, so executors
    need no copy.  See :class:`WordEncoder` for the tokenizers that fit.
    """
    with open(tokenizer_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def pack(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(shared.value, end_id, kind)
        packed, waiting, size = [], [], 0
        for text in texts.cast(pa.large_binary()):
            waiting.append(text.as_py() or b"")
            size += len(waiting[-1])
            if size > TEXT_BYTES:
                packed += encoder.encode(waiting)
                waiting, size = [], 0
        return pa.array(packed + encoder.encode(waiting), pa.binary())

    return pack


def word_encoder(spark: SparkSession, tokenizer_file: str, end_id: int, kind: str = "<u4"):
    """:func:`word_packer` as a column function."""
    pack = word_packer(spark, tokenizer_file, end_id, kind)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(pack, batches)

    return encode


def _key_hashes(key: Column, copy: Column) -> list[Column]:
    return [
        F.xxhash64(key, copy).alias("h1"),
        F.xxhash64(F.lit("second"), copy, key).alias("h2"),
    ]


def _places(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(h1 + mix(h2 + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build_hash(h1: np.ndarray, h2: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct pairs of hashes.

    Each level throws the keys that are left into twice as many places.  A key
    alone in its place has found its bit; the others go on to the next level.
    """
    levels, left = [], np.arange(len(h1))
    while len(left):
        if len(levels) == _LEVELS:
            raise ValueError("two keys have the same hashes")
        place = _places(h1[left], h2[left], len(levels), 2 * len(left))
        alone = np.bincount(place, minlength=2 * len(left)) == 1
        levels.append(alone)
        left = left[~alone[place]]
    return levels


def find_slots(levels: list[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Slot of every key: the number of set bits before its own; -1 if it has none."""
    slots, left, before = np.full(len(h1), -1), np.arange(len(h1)), 0
    for level, bits in enumerate(levels):
        place = _places(h1[left], h2[left], level, len(bits))
        hit = bits[place]
        slots[left[hit]] = before + np.cumsum(bits)[place[hit]] - 1
        before += int(bits.sum())
        left = left[~hit]
    return slots


def _fingerprints(h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    return (mix(h1 ^ mix(h2)) >> np.uint64(32)).astype("<u4")


def _unsigned(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["h1"].to_numpy().view(np.uint64), rows["h2"].to_numpy().view(np.uint64)


_INDEXED = {"file": "<i4", "start": "<i8", "n_tokens": "<i8"}


def _index_bucket(rows: pa.Table) -> pa.Table:
    h1, h2 = _unsigned(rows)
    levels = build_hash(h1, h2)
    order = np.argsort(find_slots(levels, h1, h2))
    return pa.table(
        {
            "bucket": rows["bucket"][:1],
            "sizes": [[len(bits) for bits in levels]],
            "bits": [np.packbits(np.concatenate(levels)).tobytes()],
            "prints": [_fingerprints(h1, h2)[order].tobytes()],
            **{c: [rows[c].to_numpy()[order].astype(k).tobytes()] for c, k in _INDEXED.items()},
        }
    )


def write_token_files(
    rows: DataFrame, folder: str, kind: str = "<u4", pack: Callable[[pa.Array], pa.Array] | None = None
) -> None:
    """Write (key, ids) to token files under ``folder``, with their index.

    ``ids`` are packed as the numpy type ``kind``, ``<u2`` or ``<u4``.  With ``pack``, the
    column holds what that function makes ids of: then one Python worker encodes and writes,
    where an encoded column would take a second one for every task.

    The rows come in order: partition by partition, and sorted by key inside.
    Equal keys share a partition and are told apart by their copy number, from 0.
    A task that runs again writes a new file, and only the files named in the
    table ``files`` count.
    """

    width = np.dtype(kind).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"ids-{number:06d}-{uuid.uuid4().hex[:12]}.bin"
        out, start, last, copy = None, 0, None, -1
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(f"{base}/ids")
                out = store.open_output_stream(f"{base}/ids/{name}")
            copies, starts, sizes = [], [], []
            packed = pack(batch["ids"]) if pack else batch["ids"]
            for key, ids in zip(batch["key"].to_pylist(), packed):
                copy = copy + 1 if copy >= 0 and key == last else 0
                last = key
                out.write(ids.as_buffer())
                copies.append(copy)
                starts.append(start)
                sizes.append(len(ids.as_buffer()) // width)
                start += sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    pa.array(copies, pa.int64()),
                    pa.array([number] * len(batch), pa.int32()),
                    pa.array([name] * len(batch), pa.string()),
                    pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                ["key", "copy", "file", "name", "start", "n_tokens"],
            )
        if out is not None:
            out.close()

    spark = rows.sparkSession
    fields = "copy long, file int, name string, start long, n_tokens long"
    schema = T.StructType([rows.schema["key"], *T.StructType.fromDDL(fields)])
    rows.select("key", "ids").mapInArrow(write, schema).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    files = records.groupBy("file", "name").agg(F.sum("n_tokens").alias("n")).orderBy("file")
    listed, before = [], 0
    for file in files.collect():  # one row per written file
        listed.append((file["file"], file["name"], kind, before))
        before += file["n"]
    spark.createDataFrame(listed, "file int, name string, kind string, before long").coalesce(1).write.parquet(
        f"{folder}/files"
    )

    buckets = max(1, math.ceil(records.count() / BUCKET_KEYS))
    (
        records.select(*_key_hashes(F.col("key"), F.col("copy")), "file", "start", "n_tokens")
        .withColumn("bucket", F.pmod("h1", F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(
            _index_bucket,
            "bucket long, sizes array<long>, bits binary, prints binary,"
            " file binary, start binary, n_tokens binary",
        )
        .withColumn("buckets", F.lit(buckets))
        .write.parquet(f"{folder}/index")
    )


def locate(keys: DataFrame, folder: str) -> DataFrame:
    """Look (key, copy) up in the index: adds file, offset and n_tokens.

    ``offset`` counts ids from the start of the file.  Keys that the files do not
    hold are left out, but for one in four billion.
    """
    index = keys.sparkSession.read.parquet(f"{folder}/index")
    first = index.select("buckets").first()
    buckets = first["buckets"] if first else 1
    asked = keys.select("key", "copy", *_key_hashes(F.col("key"), F.col("copy"))).withColumn(
        "bucket", F.pmod("h1", F.lit(buckets))
    )

    def find(asked: pa.Table, index: pa.Table) -> pa.Table:
        if not len(index):
            asked = asked.slice(0, 0)
        known, slots, row = np.empty(0, np.int64), np.empty(0, np.int64), None
        if len(asked):
            row = index.to_pylist()[0]
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
            levels = np.split(bits[: sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
            h1, h2 = _unsigned(asked)
            slots = find_slots(levels, h1, h2)
            same = np.frombuffer(row["prints"], "<u4")[slots] == _fingerprints(h1, h2)
            known = np.flatnonzero((slots >= 0) & same)
        places = [np.frombuffer(row[c] if row else b"", k)[slots[known]] for c, k in _INDEXED.items()]
        return pa.table(
            [asked["key"].take(known), asked["copy"].take(known), *places],
            ["key", "copy", "file", "offset", "n_tokens"],
        )

    fields = "copy long, file int, offset long, n_tokens long"
    schema = T.StructType([keys.schema["key"], *T.StructType.fromDDL(fields)])
    return (
        asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(find, schema)
    )


def read_token_files(keys: DataFrame, folder: str) -> DataFrame:
    """Ids of the given (key, copy): key, copy, start, n_tokens and ids, packed as ``<u4``.

    ``start`` is the number of ids of all documents before, over all files.
    """
    files = keys.sparkSession.read.parquet(f"{folder}/files")
    found = locate(keys, folder).join(broadcast_if_small(files), "file")
    stretches = found.withColumn("stretch", F.floor(F.col("offset") / STRETCH))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            ids = []
            places = (batch[c].to_pylist() for c in ("name", "kind", "offset", "n_tokens"))
            for new, kind, offset, n in zip(*places):
                if new != name:
                    name, file = new, store.open_input_file(f"{base}/ids/{new}")
                width = np.dtype(kind).itemsize
                stored = np.frombuffer(file.read_at(width * n, width * offset), kind)
                ids.append(stored.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("key", "copy", "start", "n_tokens")), pa.array(ids, pa.binary())],
                ["key", "copy", "start", "n_tokens", "ids"],
            )

    fields = "copy long, start long, n_tokens long, ids binary"
    schema = T.StructType([keys.schema["key"], *T.StructType.fromDDL(fields)])
    return (
        stretches.withColumn("start", F.col("before") + F.col("offset"))
        .repartition("file", "stretch")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, schema)
    )


def document_token_files(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the ids of all documents in doc_id order and read them back by doc_id.

    Returns doc_id, start (ids of all documents before), n_tokens (with the end
    id) and ids_crc32 over the packed ids.  A null text counts as empty, a null
    doc_id comes first, and rows that share a doc_id are all kept.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pack = word_packer(spark, tokenizer_file, end_id, "<u2")  # it has fewer than 65,536 ids
    folder = work_dir(spark, "token-files")
    documents = table(spark, tables_dir, "documents")
    write_token_files(
        documents.select(F.col("doc_id").alias("key"), F.col("text").alias("ids"))
        .repartitionByRange("key")
        .sortWithinPartitions("key"),
        folder,
        "<u2",
        pack,
    )
    copies = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")) - 1
    keys = documents.select(F.col("doc_id").alias("key"), copies.cast("long").alias("copy"))
    return read_token_files(keys, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
