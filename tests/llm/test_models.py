import base64
import hashlib
import os
import zlib

import numpy as np
import tiktoken

import corpus_pipeline
from rarefield.llm import language, quality, tokens, toxicity


def held_out_rows(spark, folder, job, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", label)
    return job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = held_out_rows(spark, folder, quality.document_quality, "quality")
    assert len(found) > 50 and (found["predicted"] == found["quality"]).mean() >= 0.97


def test_toxicity_on_held_out_documents(spark, data_root):
    """Few toxic documents are labelled at this size, so only ranking and clean ones are held to much."""
    folder = os.path.join(data_root, "sf0.1")
    found = held_out_rows(spark, folder, toxicity.document_toxicity, "toxic")
    toxic = found["toxic"] == 1
    assert (found["predicted"][toxic] == 1).mean() >= 0.7
    assert (found["predicted"][~toxic] == 0).mean() >= 0.99


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    found = found.toPandas()
    assert len(found) > 100 and (found["lang_pred"] == found["lang"]).mean() >= 0.98


def test_a_text_in_two_languages_gets_both(spark):
    """Two invented languages with letters of their own."""
    texts = [("abab baba abba " * 20, "one"), ("xyxy yxyx xyyx " * 20, "two"), ("abba", None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    model = language.train_languages(docs)
    mixed = [("baba abab abba " * 6 + "yxyx xyxy " * 5,), ("abba baab",), ("12 €! ½ ² ①",), (None,), ("",)]
    identify = language.language_mixture(spark, model)
    found = spark.createDataFrame(mixed, "text string").select(identify("text").alias("x"))
    found = [r["x"] for r in found.collect()]
    assert found[0]["languages"] == ["one", "two"] and 0.5 < found[0]["share"] < 0.8
    assert (found[1]["lang"], found[1]["languages"]) == ("one", ["one"])
    assert [(x["lang"], x["share"]) for x in found[2:]] == [("und", 0.0)] * 3


def test_a_text_in_four_languages_gets_all(spark):
    """Five invented languages with letters of their own; the text leaves one out."""
    words = {lang: f"{a}{b}{a}{b} {b}{a}{b}{a} {a}{b}{b}{a} " for lang, a, b in ["1ab", "2cd", "3ef", "4gh", "5ij"]}
    docs = spark.createDataFrame([(w * 20, lang) for lang, w in words.items()], "text string, lang string")
    identify = language.language_mixture(spark, language.train_languages(docs))
    mixed = "".join(words[lang] * n for lang, n in [("1", 9), ("2", 8), ("3", 7), ("4", 6)])
    found = spark.createDataFrame([(mixed,)], "text string").select(identify("text").alias("x")).first()["x"]
    assert found["languages"] == ["1", "2", "3", "4"]
    assert abs(found["share"] - 9 / 30) < 0.01


def test_odd_texts_get_a_score(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tiny, "labels.parquet"))
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("word " * 100_000,)], "text string")
    good = quality.quality_score(spark, quality.train_quality(docs, labels))
    toxic = toxicity.toxicity_score(spark, toxicity.train_toxicity(docs, labels))
    scores = odd.select(good("text").alias("g"), toxic("text").alias("t")).collect()
    assert all(0 <= r["g"] <= 1 and 0 <= r["t"] <= 1 for r in scores)
    assert scores[0] == scores[1]


def test_without_labels_nothing_is_rejected(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good_documents(docs, labels).count() == docs.count()
    assert toxicity.train_toxicity(docs, labels) is None
    assert docs.select(toxicity.toxicity_score(spark, None)("text").alias("t")).where("t > 0").isEmpty()


def test_tokens_match_the_library_on_whole_texts(spark, tiny):
    with open(tokens.default_rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    bpe = tiktoken.Encoding(
        "plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    stored = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in stored.collect()}
    for row in tokens.document_tokens(spark, tiny).collect():
        text = texts[row["doc_id"]]
        ids = bpe.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_the_token_stage_gives_the_texts_back(spark):
    texts = {1: "Two words,\n é 語 12", 2: "", 3: None}
    docs = spark.createDataFrame(
        [(i, t, "s", "en") for i, t in texts.items()], "doc_id long, text string, source string, lang string"
    )
    for row in corpus_pipeline.tokens(spark, docs, "").collect():
        text = (texts[row["doc_id"]] or "").encode()
        assert row["decoded_sha256"] == hashlib.sha256(text).hexdigest()


def test_long_texts_are_cut_without_changing_tokens(spark):
    """Made-up texts with white space, marks and letters of several scripts in every order."""
    random = np.random.default_rng(3)
    parts = ["word", " ", "  ", "\n", "\n\n ", "12", "'s", "é", "語", "\x1c", "\u00a0", "!?", "\t", "x y"]
    with open(tokens.default_rank_file(), "rb") as file:
        bpe = tokens._encoding(file.read(), tokens.SPLIT_PATTERN)
    for _ in range(300):
        text = "".join(random.choice(parts, 60))
        cut = [piece for piece, _ in tokens.pieces(text, 5)]
        assert "".join(cut) == text and len(cut) > 1
        assert [i for p in cut for i in bpe.encode_ordinary(p)] == bpe.encode_ordinary(text)


def test_long_white_space(spark):
    """The library alone encodes runs of this length, but not those of two million."""
    with open(tokens.default_rank_file(), "rb") as file:
        bpe = tokens._encoding(file.read(), tokens.SPLIT_PATTERN)
    encode, decode = tokens.token_codec(spark, tokens.default_rank_file())
    runs = [" ", "\n", "\t \n", "\u00a0 "]
    texts = [f"{a}{run * 12_000}{b}" for run in runs for a in ("", "x") for b in ("", "y", "\x1cz")]
    long = [f"{a}{run * 2_000_000}{a}" for run in runs for a in ("", "x")]
    frame = spark.createDataFrame([(t,) for t in texts + long], "text string").repartition(8, "text")
    rows = frame.select("text", encode("text").alias("ids")).withColumn("back", decode("ids"))
    rows = {r["text"]: r for r in rows.collect()}
    assert all(r["back"].decode() == text for text, r in rows.items())
    for text in texts:
        assert np.frombuffer(rows[text]["ids"], "<u4").tolist() == bpe.encode_ordinary(text)


def test_folds_use_the_id_as_text(spark):
    from pyspark.sql import functions as F

    from rarefield.llm.labelled import in_fold

    rows = spark.range(200).withColumn("out", in_fold(F.col("id"), 5, 0)).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in rows)
