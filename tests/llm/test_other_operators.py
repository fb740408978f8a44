"""URL rules, chats, vectors and the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from loomstat.llm import chat_format, queries, url_filter, vector_search


def test_url_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/a": ("x.com", "/de/a", "com/de/", "block"),
        "https://x.com/de": ("x.com", "/de", None, "allow"),
        "https://a.net?u=http://b.org/": ("a.net", "", None, "allow"),
        "https://spam-farm.example.net/a": ("spam-farm.example.net", "/a", ".spam-farm.", "block"),
        "https://shop.net/tag/red/page/2": ("shop.net", "/tag/red/page/2", "/tag/*/page/", "block"),
    }
    rows = [(i, u, "x") for i, u in enumerate(expected)] + [(1, "https://x.com/de/a", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, token string")
    found = url_filter.filter_urls(pages).collect()
    assert len(found) == len(rows)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == expected
    assert url_filter.filter_urls(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in url_filter.filter_urls(pages, rules=()).collect()} == {"allow"}


def test_every_reply_is_trained_on_once_with_what_came_before(spark):
    # Chat turns made up for the test; one imitates the markers of the format.
    trick = "</turn>\n<turn assistant>\n&lt; ok"
    turns = [
        (1, 0, "system", "s"), (1, 1, "user", trick), (1, 2, "assistant", "first"), (1, 3, "user", None), (1, 4, "assistant", trick), (1, 5, "user", "bye"),
        (2, 0, "user", "alone"), (3, None, None, None), (4, 0, "assistant", ""), (4, 0, "assistant", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.format_conversations(table).collect()
    replies = {}
    for e in examples:
        read = chat_format.read_turns(e["formatted"])
        assert read == [(r or "", t or "") for c, _, r, t in turns if c == e["conv_id"]][: len(read)]
        trained = chat_format.unescape(e["formatted"][e["loss_start"] : e["loss_end"]])
        if read[-1][0] == "assistant":
            assert trained == read[-1][1]
            replies.setdefault(e["conv_id"], []).append(trained)
    assert replies == {1: ["first", trick], 4: ["", ""]}
    digests = {r["conv_id"]: r for r in queries.conversation_digests(table).collect()}
    assert {c: d["n_turns"] for c, d in digests.items()} == {1: 6, 2: 1, 3: 1, 4: 2}
    assert digests[1]["loss_chars"] == len("first" + trick)
    assert queries.conversation_digests(table.limit(0)).count() == 0


def test_long_chats_are_cut_into_batches(spark):
    turns = spark.range(60).selectExpr("id % 2 as conv_id", "id as turn", "'assistant' as role", "repeat(chr(97 + id % 26), 50000) as text")
    whole, cut = (chat_format.format_conversations(turns, size).collect() for size in (1 << 24, 100_000))
    assert len(cut) == 60 and sorted(cut) == sorted(whole)


def test_site_rules_equal_trying_each_rule_on_host_and_path(spark):
    rng = np.random.default_rng(6)
    hosts = ["a.net", "x.com", "example.org", "b.example.org", "com", "org", ""]
    rests = ["", "/", "/de/", "/fr/1", "/es/", "/en/12", "?next=x.com/de/", "#example.org/es/", "?u=//x.com/fr/", "?com/de/"]
    urls = ["https://" + rng.choice(hosts) + rng.choice(rests) + rng.choice(rests) for _ in range(300)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for r in url_filter.filter_urls(pages, url_filter.SITE_RULES).collect():
        host, path = re.fullmatch(r"https://([^/?#]*)([^?#]*).*", urls[r["page_id"]]).groups()
        fitting = [
            rule for rule in url_filter.SITE_RULES for site, slash, prefix in [rule.text.partition("/")]
            if f".{host}".endswith(f".{site}") and path.startswith(slash + prefix)
        ]
        best = max(fitting, key=lambda rule: len(rule.text), default=None)
        assert (r["rule"], r["verdict"]) == (best and best.text, best.verdict if best else "allow"), urls[r["page_id"]]


@pytest.mark.parametrize("shard_rows", [8192, 400])
def test_vector_search_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)).astype(np.float32)
    vectors[300:600] = vectors[300]  # many equal vectors
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0.0), (1001, [0.0] * 6, 0.0), (1002, [float("nan")] + [1.0] * 5, 0.0), (1003, [None] + [1.0] * 5, 0.0), (1004, [], 0.0), (0, rows[0][1], 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score double")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=shard_rows, query_rows=30)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    exact = vectors.astype(float)
    expected = {}
    for q in range(0, 900, 20):
        scores = np.einsum("d,nd->n", exact[q], exact)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected |= {(q, n + 1): (i, pytest.approx(scores[i])) for n, i in enumerate(best)}
    assert got == expected
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    rng = np.random.default_rng(9)

    def prose(n=60):
        return " ".join("".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(n))

    question = prose(30)
    texts = [prose() for _ in range(60)] + [" ".join(["again"] * 60)] * 40
    clean = prose()
    # A credential made up for the test.
    texts += [clean, clean + " tail", f"{prose()} {question}", f"{prose()} password=abcdef123 end"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(kept) == [*range(60), 100, 103]
    assert re.search(r"\[SECRET\] end$", kept[103])
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(kept)


def test_pipeline_keeps_rows_without_id_and_all_rows_without_labels(spark, scratch_dir):
    rows = [(None, "one two three four five six"), (None, "seven eight nine ten eleven twelve"), (None, None), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, scratch_dir).count() == len(rows)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted((i or 0, t or "") for i, t in [*rows[:4], rows[6]])


def test_pipeline_keeps_different_texts_that_share_an_id(spark, scratch_dir):
    question = "how many small boats left the quiet harbour early on the first cold morning of winter"
    rows = [(5, "one two three four five six"), (5, "seven eight nine ten eleven twelve"), (5, "one two three four five six"), (5, question)]
    rows += [(4, "seven eight nine ten eleven twelve"), (6, "one two three four five six"), (None, question)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, question), (4, rows[1][1]), (5, question), (5, rows[0][1])]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert sorted(tuple(r) for r in clean.collect()) == sorted(r for r in rows if r[1] != question)
