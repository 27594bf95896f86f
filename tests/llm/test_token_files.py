"""Token files: exact round trips, unknown keys and odd rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarefield.llm.token_files import (
    build_hash,
    document_token_files,
    find_slots,
    locate,
    read_token_files,
    write_token_files,
)


def test_hash_is_minimal_and_perfect():
    draw = np.random.default_rng(2)
    for n in (1, 2, 5000):
        h1, h2 = draw.integers(0, 2**63, (2, n)).astype(np.uint64)
        h1[: n // 3] = 7  # equal first hashes are told apart by the second
        slots = find_slots(build_hash(h1, h2), h1, h2)
        assert sorted(slots) == list(range(n))


def test_keyed_access(spark, tmp_path):
    folder = f"file://{tmp_path}/files"
    ids = {f"k{k:04d}": np.arange(k % 7, dtype="<u4").tobytes() for k in range(900)}
    rows = spark.createDataFrame(
        [(k, bytearray(v)) for k, v in ids.items()] + [(None, bytearray(4))], "key string, ids binary"
    )
    write_token_files(rows.repartitionByRange(5, "key").sortWithinPartitions("key"), folder)
    asked = spark.createDataFrame(
        [(k, 0) for k in [*ids, None, "absent", "k9999"]] + [("k0001", 1)], "key string, copy long"
    )
    found = {r["key"]: bytes(r["ids"]) for r in read_token_files(asked, folder).collect()}
    assert found == ids | {None: bytes(4)}
    assert locate(asked.where("copy = 1"), folder).count() == 0


def test_documents_equal_the_tokenizer(spark, tmp_path):
    texts = {
        3: "Hello there, it's  GREAT    étude\x1c1234",
        1: None,
        2: "",
        9: "wide\n\n" + " " * 100_000 + "gap " + "long" * 20_000,
        7: "<|endoftext|> stays text İΣ",
    }
    rows = [(k, t, 0) for k, t in texts.items()] + [(3, texts[3], 0), (None, "no id", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, start int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        digest = zlib.crc32(np.array(ids, "<u4").tobytes())
        expected.append((doc_id, start, len(ids), digest))
        start += len(ids)
    got = document_token_files(spark, str(tmp_path), path).orderBy("start").collect()
    assert [tuple(r) for r in got] == expected


def test_one_worker_encodes_and_writes(spark, tmp_path):
    """Ids made while writing are read back like given ones."""
    rows = spark.createDataFrame([(k, "a" * k) for k in range(50)], "key long, ids string").coalesce(1)

    def pack(texts):
        return pa.array([np.arange(len(text.as_py()), dtype="<u2").tobytes() for text in texts], pa.binary())

    write_token_files(rows.sortWithinPartitions("key"), f"file://{tmp_path}/files", "<u2", pack)
    asked = rows.selectExpr("key", "0L AS copy")
    found = {r["key"]: bytes(r["ids"]) for r in read_token_files(asked, f"file://{tmp_path}/files").collect()}
    assert found == {k: np.arange(k, dtype="<u4").tobytes() for k in range(50)}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert document_token_files(spark, str(tmp_path)).count() == 0
    assert document_token_files(spark, str(tmp_path)).select(F.sum("start")).first()[0] is None
