"""Lexical search, the token-id store and hard-negative mining against brute force, on made-up rows."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import hard_negatives, id_store, lexical, warc_index
from reelhouse.llm.queries import whole_vectors
from reelhouse.llm.tokens import encoder_of_json, largest_id

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null and empty ones, separators only, repeats, other scripts, a long one."""
    r = random.Random(3)
    words = ["sun", "Rain", "ÉTÉ", "été", "wind-up", "日本", "x1", "storm's", "a_b", "FOG", " ice", "hail\x85"]
    out = [" ".join(r.choice(words) for _ in range(r.randint(1, 40))) for _ in range(60)]
    return [None, "", " \n--", "one", *out, *out[:5], out[0], " ".join(r.choice(words) for _ in range(4000))]


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(texts, queries, k):
    known = {i: collections.Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n_docs, n_terms = len(known), sum(sum(c.values()) for c in known.values())
    df = collections.Counter(w for c in known.values() for w in c)
    out = []
    for name, query in enumerate(queries):
        scores = []
        for i, c in known.items():
            m = 75 + (25 * sum(c.values()) * n_docs) // n_terms
            parts = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(query) if w in c]
            scores += [(-sum(parts), i)] if sum(parts) > 0 else []
        out += [(name, place + 1, i, -s) for place, (s, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("most", [5, lexical.TERMS])
def test_search_ranks_like_brute_force(spark, texts, monkeypatch, most):
    monkeypatch.setattr(lexical, "BLOCK", 7)
    queries = ["rain rain sun", "日本 ICE", None, "", "nothing here", "été fog x1 one a b", "rain rain sun"]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int, rank int")
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    assert sorted(map(tuple, lexical.search(docs, items, k=6, max_terms=most).collect())) == ranked(texts, queries, 6)
    assert lexical.search(docs.where("false"), items).count() == lexical.search(docs, items.where("false")).count() == 0


def test_tiles_keep_sums_exact():
    weights = np.array([[3.0, 5, 1, 9, 2], [1, 1, 1, 1, 1]])
    tiles = lexical.exact_tiles(weights, lexical.EXACT // 10, width=3)
    assert [(t.start, t.stop) for t in tiles] == [(0, 3), (3, 4), (4, 5)]


def test_every_key_has_a_slot_of_its_own():
    keys = id_store.key_hash(np.arange(-5000, 5000), np.zeros(10000, np.int64))
    known = id_store.PerfectHash.of(keys)
    again = id_store.PerfectHash.unpack(*known.pack())
    assert sorted(again.slots(keys)) == list(range(10000))
    assert len(id_store.PerfectHash.of(keys[:0]).slots(keys)) == 10000


@pytest.mark.parametrize("largest", [None, 2**20])
def test_ids_come_back_from_the_store(spark, texts, largest):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [(i * 7 - 50, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (6, "twice", "x"), (6, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
    store = id_store.write_store(docs, lambda: encoder_of_json(vocabulary), 2, largest or largest_id(vocabulary))
    found = id_store.read_documents(store, docs.unionByName(docs.selectExpr("doc_id + 100000 doc_id", "text", "file"))).collect()
    want = collections.Counter()
    for i, text, _ in rows:
        want[i, zlib.crc32(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())] += 1
    assert collections.Counter((r.doc_id, zlib.crc32(r.ids)) for r in found) == want
    at = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == at and len(row.ids) == 4 * row.n_tokens
        at += row.n_tokens
    order = [-math.inf if r.doc_id is None else r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert order == sorted(order)
    nothing = id_store.write_store(docs.where("false"), lambda: encoder_of_json(vocabulary), 2, 100)
    assert id_store.read_documents(nothing, docs).count() == 0


def mined(rows, anchors, k=5):
    out = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:k]:
            fits = [(i, -t) for t, i, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:k]
            out += [(a, p, place + 1, i, -s, t) for place, (i, t) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 40])
def test_negatives_are_those_of_brute_force(spark, monkeypatch, spread):
    """Made-up vectors around a few centres, with many equal ones; small trees, so that they have levels."""
    for name, value in (("TREE", 64), ("LEAF", 4), ("ROOTS", 3), ("ANCHORS", 5)):
        monkeypatch.setattr(hard_negatives, name, value)
    r = np.random.default_rng(spread)
    centres = r.integers(-60, 60, (6, 5))
    rows = [(i, int(r.integers(0, 4)), (centres[i % 6] + r.integers(-spread, spread, 5)).tolist()) for i in range(600)]
    rows += [(600 + i, i % 4, [9, 9, 9, 9, 9]) for i in range(150)] + [(750, 9, [1, 2, 3, 4, 5]), (751, 1, [0] * 5)]
    odd = [(None, 1, [1] * 5), (800, None, [1] * 5), (801, 1, None), (802, 1, [1, None, 1, 1, 1])]
    table = spark.createDataFrame([(*x, 0, 0) for x in rows + odd], "vec_id long, label int, vector array<long>, tree int, part int")
    anchors = {i for i, _, _ in rows if i % 25 == 0}
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 25 == 0).collect())) == mined(rows, anchors)
    assert hard_negatives.mine(table.where("false"), F.lit(True)).count() == 0


def test_vectors_become_whole_numbers(spark):
    values = [[0.5, -0.001], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], None]
    rows = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>")
    assert [tuple(r) for r in whole_vectors(rows).collect()] == [(0, [128, -1])]


def test_captures_are_found_by_search(spark, monkeypatch):
    """Made-up pages, many under one address, with missing ids and repeats, in blocks of three captures."""
    monkeypatch.setattr(warc_index, "BLOCK", 3)
    rows = [(i if i % 11 else None, f"http://{'hot' if i % 3 else i % 7}.example/{i % 2}", f"page {i}") for i in range(90)] + [(4, "http://hot.example/0", "page 4")] * 8
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = warc_index.archive_pages(pages)
    everything = sorted(map(str, warc_index.list_captures(directory).collect()))
    assert len(everything) == len(rows)
    assert sorted(map(str, warc_index.find_captures(directory, warc_index.page_keys(pages)).collect())) == everything
    wanted = warc_index.page_keys(pages.where("page_id IN (4, 50)")).unionByName(
        spark.createDataFrame([("example,absent)/", 4), ("", None), ("zzz", 1)], "key string, page_id long"))
    assert sorted(r.page_id for r in warc_index.read_captures(directory, wanted).collect()) == [4] * 9 + [50]
    empty = warc_index.archive_pages(pages.limit(0))
    assert warc_index.find_captures(empty, wanted).count() == 0
