import os
import random
import re

import duckdb
import pytest

import corpus_pipeline
from rarefield.llm import exact_dedup, near_dedup, url_rules

COLUMNS = "doc_id long, text string, lang string, source string, keep_id string, row string"


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def docs_of(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in texts], COLUMNS)


def same_as_sql(spark, folder, job, sql, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    assert rows_of(job(spark, folder)) == sorted(con.execute(sql).fetchall(), key=repr)


def test_exact_copies_match_sql(spark, tiny):
    job = exact_dedup.document_copies
    same_as_sql(spark, tiny, job, exact_dedup.DOCUMENT_COPIES_SQL, "documents")


def test_url_verdicts_match_sql(spark, tiny):
    same_as_sql(spark, tiny, url_rules.page_verdicts, url_rules.PAGE_VERDICTS_SQL, "pages")


@pytest.mark.parametrize("job", ["exact", "url"])
def test_odd_tables_match_sql(spark, odd, job):
    if job == "url":
        same_as_sql(spark, odd, url_rules.page_verdicts, url_rules.PAGE_VERDICTS_SQL, "pages")
    else:
        job = exact_dedup.document_copies
        same_as_sql(spark, odd, job, exact_dedup.DOCUMENT_COPIES_SQL, "documents")


ODD_TEXTS = [
    (5, "a b  c"),
    (3, "a b c"),
    (4, "ab\tc "),
    (7, None),
    (6, ""),
    (8, " \n"),
    (None, "same"),
    (None, "same"),
    (9, "x" * 200_000),
    (9, "x" * 200_000),
]


def test_exact_copies_keep_the_longest_then_the_smallest_id(spark):
    found = exact_dedup.exact_copies(docs_of(spark, ODD_TEXTS)).collect()
    kept = sorted((r["keep_id"] or -1, r["group_size"]) for r in found if r["kept"])
    assert kept == [(-1, 2), (5, 3), (8, 3), (9, 2)]
    docs = docs_of(spark, ODD_TEXTS)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in left.collect()) == [-1, 5, 8, 9]


def test_a_hot_text_is_sliced_and_still_one_group(spark):
    texts = [(i, "hot text" if i % 2 else f"text {i}") for i in range(400)]
    docs = docs_of(spark, texts)
    runs = exact_dedup.sorted_runs(docs, slice_rows=20).where("first").collect()
    slices = [r["copies"] for r in runs if r["slice"] is not None]
    assert len(slices) > 5 and sum(slices) == 200 and max(slices) <= 40
    found = exact_dedup.exact_copies(docs, slice_rows=20).where("group_size > 1").collect()
    assert len(found) == 200 and {r["group_size"] for r in found} == {200}
    assert [r["doc_id"] for r in found if r["kept"]] == [1]
    left = exact_dedup.drop_exact_copies(docs, slice_rows=20).collect()
    assert len(left) == 201 and [r["doc_id"] for r in left if r["text"] == "hot text"] == [1]


def test_url_parts_and_longest_rule(spark):
    urls = {
        "http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://example.com/de/1://b": ("example.com", "/de/1://b", "example.com/de/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://archive.org/web/http://example.net/en/": (
            "archive.org",
            "/web/http://example.net/en/",
            None,
            "allow",
        ),
        "http://example.com/a.net/x": ("example.com", "/a.net/x", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "h") for u in urls] * 2, "url string, host string")
    found = url_rules.judge_urls(pages, url_rules.EXAMPLE_RULES)
    assert {r["url"]: tuple(r)[1:] for r in found.collect()} == urls
    assert url_rules.judge_urls(pages.limit(0), url_rules.EXAMPLE_RULES).count() == 0


def brute_force_groups(texts, least=80, length=2):
    """Component of every (position, text), by comparing all pairs of shingle sets."""
    sets = []
    for _, text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        runs = set(zip(*(words[k:] for k in range(length)), strict=False))
        sets.append(runs or {tuple(words)} if words else set())
    group = list(range(len(texts)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= least * (len(sets[a]) + len(sets[b]) - shared):
                group[root(a)] = root(b)
    members = {}
    for k, (doc_id, _) in enumerate(texts):
        members.setdefault(root(k), []).append(doc_id)
    return [(i, len(s), min(members[root(k)])) for k, ((i, _), s) in enumerate(zip(texts, sets))]


def test_near_copies_match_all_pairs(spark, tiny):
    stored = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    texts = [tuple(r) for r in stored.select("doc_id", "text").collect()]
    found = near_dedup.document_near_copies(spark, tiny)
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(brute_force_groups(texts))


def test_near_copies_of_a_drifting_chain(spark):
    """Texts made up so that only neighbours are similar enough, plus odd rows."""
    words = [f"w{k}" for k in range(400)]
    texts = [(50 - k, " ".join(words[6 * k : 6 * k + 100])) for k in range(30)]
    texts += [(100, "One"), (101, "one "), (102, None), (103, " "), (104, "one two"), (104, "one two")]
    found = near_dedup.near_copies(docs_of(spark, texts), words=2)
    rows = sorted(tuple(r)[:3] for r in found.collect())
    assert rows == sorted(brute_force_groups(texts))
    left = near_dedup.drop_near_copies(docs_of(spark, texts), words=2)
    assert sorted(r["doc_id"] for r in left.collect()) == [21, 100, 102, 103, 104]
    assert left.columns == docs_of(spark, texts).columns
    assert near_dedup.drop_near_copies(docs_of(spark, texts).limit(0)).count() == 0


def test_near_copies_outside_a_large_group(spark, monkeypatch):
    """Texts made up so that many lie close to a group of copies, some just close enough."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 40)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(240):
        words = list(base)
        for place in draw.sample(range(120), draw.choice([1, 3, 6, 7, 8, 10, 12, 14])):
            words[place] = f"x{k}-{place}" if k % 3 else f"y{place}"
        texts.append((k, " ".join(words)))
    found = near_dedup.near_copies(docs_of(spark, texts), words=2)
    groups = brute_force_groups(texts)
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(groups)
    assert 20 < len({g[2] for g in groups}) < 220


def test_near_copies_share_runs_of_five_words(spark, monkeypatch):
    """Made-up texts: two changed words leave four fifths of the word pairs, but not of longer runs."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 40)
    base = [f"w{k}" for k in range(60)]
    texts = [(0, " ".join(base)), (1, " ".join(base[:20] + ["x"] + base[21:40] + ["y"] + base[41:]))]
    texts += [(2, " ".join(base + ["z"])), (3, "a b c"), (4, "A b  c"), (5, "a b c d"), (6, ""), (7, None)]
    draw = random.Random(6)
    for k in range(10, 200):
        words = [f"v{k}" for k in range(120)]
        for place in draw.sample(range(120), draw.choice([1, 2, 3, 4])):
            words[place] = f"x{k}-{place}" if k % 3 else f"y{place}"
        texts.append((k, " ".join(words)))
    found = near_dedup.near_copies(docs_of(spark, texts))
    groups = brute_force_groups(texts, length=5)
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(groups)
    assert len({g[2] for g in groups}) < len({g[0] for g in groups})
    left = corpus_pipeline.near_copies(spark, docs_of(spark, texts[:8]), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 3, 5, 6, 7]
