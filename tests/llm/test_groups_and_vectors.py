"""Fingerprints, the conversation trie and whitening against plain computations on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loomstat.llm import conversation_trie, simhash, whitening

ODD_TEXTS = [None, "", " \t\n", "One", "one  TWO", "one two", "a b c", "É é", "a " * 50 + "b", "\x1c \x85 \xa0 x y"]


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(n, linked):
    group = list(range(n))
    for a, b in combinations(range(n), 2):
        if linked(a, b):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return group


def test_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks()
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in combinations(range(64), 2))


def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 100)
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 300]))]
        texts.append(" ".join(words))
        for _ in range(12):  # near copies, each made from the one before
            words[rng.randrange(len(words))] = "X"
            texts.append("\n".join(words))
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)], "doc_id long, text string, component long, fingerprint string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    expected = plain_groups(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_masks_still_find_every_link(spark):
    rng = random.Random(2)
    values = {0, 2**63, 2**64 - 1} | {sum(1 << rng.randrange(0, 28, 3) for _ in range(4)) for _ in range(300)} | {rng.randrange(2**64) for _ in range(50)}
    values = sorted(values)
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    links = {frozenset((r["a"], r["b"])) for r in simhash._links(frame).collect()}
    signed = [simhash.signed(v) for v in values]
    by_links = plain_groups(len(values), lambda a, b: frozenset((signed[a], signed[b])) in links)
    assert by_links == plain_groups(len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 2)


def plain_trie(conversations):
    """Nodes by their turns; conversations is a dict from id to a list of turns."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(o) == len(m) + 1 and o[:-1] == m for o in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return rows


@pytest.mark.parametrize("shard_rows", [32_768, 40])
def test_trie_equals_plain_prefixes(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", shard_rows)
    rng = random.Random(4)
    texts = ["", "hi", "hi ", "é😀", "longer text"]
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(6))] for c in range(-3, 150)}
    conversations |= {c: [("user", "same")] * 3 for c in range(200, 260)} | {300: [("user", "x")] * 100}
    rows = [(c, i, r, t, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(400, None, None, "b", 0), (400, 0, "", None, 0), (None, 0, "user", "no id", 0)]
    conversations[400] = [("", "b"), ("", "")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.shared_openings(turns, ids).collect()
    names = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert {(r["conv_id"], r["depth"]): tuple(r[n] for n in names) for r in found} == plain_trie(conversations)
    assert len(found) == len(plain_trie(conversations))
    assert conversation_trie.shared_openings(turns.limit(0)).count() == 0


def test_dot_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high, rows in ((-200, 90, 300), (5, 6, 3), (-(2**62), 2**62, 70)):
        x = rng.integers(low, high, (rows, 5))
        exact = np.column_stack([np.ones(rows, int), x]).astype(object)
        assert (whitening.dot_products(x) == exact.T @ exact).all()


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[100:200] = vectors[100]
    odd = [(900, None, 0), (901, [1.0] * 5 + [float("nan")], 0), (902, [None] + [1.0] * 5, 0), (903, [], 0), (904, [1.0], 0), (905, [float("-inf")] * 6, 0), (0, vectors[0].tolist(), 0)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>, n long")
    x = np.floor(vectors.astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whiten(table).collect()
    assert len(found) == 401 * 4
    signs = {}
    for r in found:
        c, i = r["component"], r["vec_id"]
        white = (x[i] - total / n) @ basis[:, -c] / np.sqrt(values[-c])
        sign = signs.setdefault(c, np.sign(white * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * white, abs=1e-9)
        assert (r["n"], int(r["deviation"])) == (n, int(((n * x[i] - total) ** 2).sum()))
        assert r["explained"] == pytest.approx(values[-c] / values.sum())
        assert r["identity_error"] < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 150")).count() == 0
