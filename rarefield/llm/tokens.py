"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are stored as little-endian unsigned 32-bit integers, the usual form
of token files for training: ``np.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.sources.tables import table

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 50_000
# No match of the split pattern runs from a visible character into white space.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# The library cannot search a match as long as this; the pattern's white space leaves out four
# control characters that Python's has.
_LONG_WHITE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
_WHOLE = r"(?s).+"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text only where the split pattern ends a match anyway.

    Yields (piece, whole), where ``whole`` marks white space that is one match:
    a long run, without its last character if something visible follows.  A
    stretch of ``size`` characters without a place to cut stays together.
    """
    start = 0
    for run in [*_LONG_WHITE.finditer(text), None]:
        end = run.start() if run else len(text)
        while end - start > size:
            cut = _SAFE_CUT.search(text, start + size, end)
            if not cut:
                break
            yield text[start : cut.start()], False
            start = cut.start()
        if end > start:
            yield text[start:end], False
        if run:
            start = run.end() - (run.end() < len(text))
            yield text[run.start() : start], True


def token_codec(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """Column functions (encode, decode) for the vocabulary of a rank file.

    ``encode`` turns text into packed token ids, without special tokens;
    a null text counts as empty.  ``decode`` turns packed ids into the bytes
    they stand for; null stays null.  The driver reads the file, so executors
    need no copy of it.
    """
    with open(rank_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        packed = []
        for text in texts:
            ids = []
            for piece, whole in pieces(text.as_py() or ""):
                bpe = _encoding(shared.value, _WHOLE if whole else pattern)
                ids += bpe.encode_ordinary(piece)
            packed.append(np.array(ids, "<u4").tobytes())
        return pa.array(packed, pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _encoding(shared.value, pattern)
        return pa.array(
            [
                bpe.decode_bytes(np.frombuffer(x.as_py(), "<u4").tolist()) if x.is_valid else None
                for x in ids
            ],
            pa.binary(),
        )

    return encode, decode


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(
    spark: SparkSession, tables_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode every document, decode it again and digest both.

    Returns doc_id, n_tokens, ids_sha256 over the packed ids and
    decoded_sha256 over the decoded bytes.
    """
    encode, decode = token_codec(spark, rank_file or default_rank_file())
    return (
        table(spark, tables_dir, "documents")
        .select("doc_id", encode("text").alias("ids"))
        .select("doc_id", "ids", decode("ids").alias("bytes"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("bytes", 256).alias("decoded_sha256"),
        )
    )
