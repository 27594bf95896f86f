import os
import zlib

import pytest
from pyspark.sql import functions as F

from rarefield.llm import fingerprints, mixing, sharding


def test_shards_move_only_into_the_new_one(spark, tiny):
    rows = sharding.document_shards(spark, tiny).toPandas()
    moved = rows["shard"] != rows["grown_shard"]
    assert 0 < moved.sum() < len(rows) / 5 and set(rows["grown_shard"][moved]) == {16}
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_shard_shares_follow_the_weights(spark):
    rows = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1, 3]).alias("s"))
    assert rows.where("s = 1").count() == pytest.approx(15_000, rel=0.03)
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [1, 0])


def test_shards_of_odd_rows(spark, tmp_path):
    texts = [(1, "é"), (1, "é"), (None, None), (None, "x"), (2, "")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, shard int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    crc = zlib.crc32("é".encode())
    assert sorted((r["size"], r["text_crc32"]) for r in rows)[-2:] == [(3, crc), (3, crc)]
    assert len({(r["shard"], r["slot"]) for r in rows}) == 5
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1


def prints(spark, texts, **settings):
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in frame.select(fingerprints.fingerprint(F.col("text"), **settings)).collect()]


def test_a_full_fingerprint_holds_every_shingle(spark):
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(words), " ".join(words) + " w0 w1 w2 w3 w4", " A  b\n", "a b", "", None, " "]
    found = prints(spark, texts, share=1.0)
    sizes = [len(f["kept"]) for f in found]
    assert sizes == [36, 40, 1, 1, 0, 0, 0] and found[2] == found[3] and found[4]["least"] is None


def test_short_texts_are_told_apart(spark):
    """Nearly all of these made-up texts have an empty sample."""
    texts = [f"one{k} two{k}" for k in range(60)]
    frame = spark.createDataFrame(list(zip(texts, texts[1:] + texts[:1])), "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(c), share=0.001) for c in "ab")
    rows = frame.select(
        fingerprints.similarity(a, a).alias("same"),
        fingerprints.similarity(a, b).alias("other"),
        fingerprints.containment(a, b).alias("inside"),
        fingerprints.as_string(a).alias("text"),
    ).collect()
    assert all((r["same"], r["other"], r["inside"]) == (1.0, 0.0, 0.0) for r in rows)
    assert len({r["text"] for r in rows}) == 60


def test_fingerprints_estimate_similarity_and_containment(spark):
    words = [f"w{k}" for k in range(9_000)]
    whole, part = " ".join(words), " ".join(words[:3_000])
    frame = spark.createDataFrame([(whole, part)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    row = frame.select(
        fingerprints.similarity(a, b),
        fingerprints.containment(b, a),
        fingerprints.containment(a, b),
        fingerprints.merged(a, b) == a,
    ).first()
    assert row[0] == pytest.approx(1 / 3, abs=0.05) and row[1] == 1 and row[3]
    assert row[2] == pytest.approx(1 / 3, abs=0.05)


def test_the_mix_meets_its_targets(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    wanted = {"lang": {"en": 0.5, "de": 0.25, "fr": 0.25}}
    rows = mixing.mix_sources(docs, targets=wanted, budget=0.2, flatten=1.0).toPandas()
    assert len(rows) == docs.count() and rows["chance"].between(0, 1).all()
    expected = (rows["tokens"] * rows["chance"]).groupby(rows["lang"]).sum()
    shares = expected / expected.sum()
    assert shares["en"] == pytest.approx(0.5, abs=0.05) and shares["es"] == 0
    assert not rows["chosen"][rows["chance"] == 0].any()
    assert rows["chosen"][rows["chance"] == 1].all()


def test_the_mix_tells_which_targets_it_misses(spark):
    """Made-up documents of two topics, one of them too rare for its target."""
    docs = [(k, "x" * 396, "s", "en", "rare" if k < 10 else "common") for k in range(100)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, topic string")
    settings = {"topic": F.col("row.topic"), "targets": {"topic": {"rare": 0.5, "common": 0.5}}}
    for budget, reached in [(0.1, 500), (0.6, 1000)]:
        rows = mixing.mix_sources(docs, budget=budget, **settings).toPandas()
        rare = rows[rows["topic"] == "rare"].iloc[0]
        assert rare["topic_target"] == pytest.approx(budget * 5000)
        assert rare["topic_reached"] == pytest.approx(reached, rel=0.01)
        expected = (rows["tokens"] * rows["chance"]).groupby(rows["topic"]).sum()
        assert expected["rare"] == pytest.approx(rare["topic_reached"])


def test_mixing_odd_rows(spark):
    texts = [(1, None, None, None), (1, None, None, None), (None, "", "en", "a"), (2, "x " * 9_000, "", "b")]
    docs = spark.createDataFrame(
        [(*t, "clash") for t in texts], "doc_id long, text string, lang string, source string, topic string"
    )
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 4 and all(0 <= r["chance"] <= 1 for r in rows)
    assert mixing.draw_mix(docs, budget=1.0, flatten=1.0).columns == docs.columns
    assert mixing.draw_mix(docs.limit(0)).count() == 0
