"""Each operator against a brute-force version or an exact round trip, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import (
    bpe, line_dedup, mixing_lm, packing, quality_rules, simhash, substring_dedup, topk, url_templates, warc_index,
)
from reelhouse.llm.components import connected_components
from reelhouse.llm.tokens import encoder_of_json, encoding_of_ranks, read_ranks
from reelhouse.llm.words import expand, index_words, read_places

SCHEMA = "doc_id long, text string, row string, code long, n_words long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null and empty ones, repeats, near copies, a long one; names that operators use inside."""
    r = random.Random(5)
    words = ["sun", "Rain", "été", "wind", "hail", "日本", "fog", "ice", "x1", "storm"]
    base = [" ".join(r.choice(words) for _ in range(r.randint(25, 60))) for _ in range(12)]
    texts = [None, "", " \t\n", "one", *base, *base[:4], base[5] + " end", base[6].replace("sun", "sum", 1), "\n".join(base[7:10])]
    texts += [" ".join(r.choice(words) for _ in range(5000)), "a a a a a a\na a a a a a", "double  space \n and   more  "]
    rows = [(i, t, "r", 7, -1) for i, t in enumerate(texts)] + [(None, base[0], None, None, None), (5, texts[5], "r", 7, -1)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return substring_dedup.WORD.findall(text or "")


def test_components_join_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 1 for i in range(2, 41)} | {101: 100}


def test_edit_distance_and_segments():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    r = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(r.choice("abc") for _ in range(r.randint(0, 12))) for _ in range(2))
        most, d = r.randint(1, 3), distance(a, b)
        assert line_dedup.edit_distance(a, b, most) == min(d, most + 1)
        short, long = sorted((a, b), key=len)
        if 0 < d <= most < len(short):
            listed = {k for k, own in line_dedup.segment_keys(short, most) if own}
            assert listed & {k for k, _ in line_dedup.segment_keys(long, most)}


def test_segments_cover_a_line_of_any_characters():
    """Made-up lines; places count four bytes a character, also beyond the basic plane."""
    for line in ("made up", "été 日本 \U0001f600 sun", "\U0001f600" * 31):
        for most in (1, 2, 3):
            places = [place for place, _, own in line_dedup.segment_places(len(line), most) if own]
            data = line.encode("utf-32-le")
            assert len(places) == most + 1 and b"".join(data[place] for place in places) == data
            listed = {k for k, own in line_dedup.segment_keys(line, most) if own}
            assert listed & {k for k, _ in line_dedup.segment_keys(line[:2] + "\U0001f601" + line[2:], most)}


def test_lines_keep_their_first_place(spark):
    line = "this made-up line is long enough to be compared"
    rows = [(1, f"{line}\nown\n\n"), (2, f"{line}!\nnew"), (3, f"own\n{line}!?\nthis line is another one altogether, isn't it"), (4, None)]
    out = {r.doc_id: r for r in line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].text for i in (1, 2, 3, 4)] == [rows[0][1], "new", "this line is another one altogether, isn't it", None]
    assert [(out[i].n_lines, out[i].n_removed) for i in (1, 2, 3, 4)] == [(2, 0), (2, 1), (3, 2), (0, 0)]


def test_short_lines_may_have_an_edit_for_ten_characters(spark):
    """Made-up lines around the lengths at which one more edit is allowed."""
    pairs = [("a short, line", "a short line", 1), ("ninechars", "nine chars", 1), ("eighteen character", "eighteen characters!", 1),
             ("eleven char", "elfen chars", 0), ("12345678", "12345679", 0), ("twenty-one characters", "twenty one character", 1)]
    rows = [(i, "\n".join(pair[:2])) for i, pair in enumerate(pairs)]
    out = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in out} == {i: pair[2] for i, pair in enumerate(pairs)}


def test_links_and_classes_of_lines(spark, monkeypatch):
    """Made-up lines, each a few letters off a base line, compared with all others; also in small tiles."""
    r = random.Random(2)
    lines = []
    for base in ("the first line of this test has some words", "quite another line, made of other words", "a short line"):
        for _ in range(14):
            line = list(base)
            for _ in range(r.randint(0, 2)):
                line[r.randrange(len(line))] = r.choice("xyz")
            lines.append("".join(line))
    allowed = {(a, b): min(2, max(len(a), len(b)) // 10) for a in lines for b in lines}
    near = {a: {b for b in lines if a != b and line_dedup.edit_distance(a, b, allowed[a, b]) <= allowed[a, b]} for a in lines}
    group = {a: a for a in lines}
    for _ in lines:
        group = {a: min(group[b] for b in (a, *near[a])) for a in lines}
    docs = spark.createDataFrame([(i // 3, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)], "doc_id long, text string")
    for tile in (512, 4):
        monkeypatch.setattr(line_dedup, "TILE", tile)
        classes = {}
        for row in line_dedup.dedupe_lines(docs).collect():
            own = lines[3 * row.doc_id : 3 * row.doc_id + 3]
            assert row.n_links == sum(len(near[line]) for line in own)
            classes |= dict(zip(own, row.class_ids, strict=True))
        assert len(set(classes.values())) == len(set(group.values())) == len({(group[a], classes[a]) for a in lines})


def test_odd_rows_keep_their_columns(docs):
    for step in (line_dedup.dedupe_lines, substring_dedup.remove_repeats):
        out = step(docs)
        assert set(docs.columns) <= set(out.columns) and out.count() == docs.count()
        assert step(docs.where("false")).count() == 0


def test_fingerprint_groups(docs):
    out = simhash.near_duplicates(docs).collect()
    marks = sorted({r.fingerprint for r in out})
    group = {m: m for m in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = defaultdict(list)
    for r in out:
        lowest[group[r.fingerprint]] += [] if r.doc_id is None else [r.doc_id]
    assert len(out) == docs.count() and all(r.component_id == min(lowest[group[r.fingerprint]]) for r in out)
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_one_document_of_each_group_is_left(spark):
    """Made-up texts whose ids repeat or are missing."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(3, one), (3, one), (None, one), (7, one), (None, two), (None, two), (5, three)]
    out = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.text, r.doc_id) for r in out.collect()) == [(one, 3), (two, None), (three, 5)]


def test_a_large_bucket_keeps_its_clusters():
    """A chain of fingerprints, one bit apart each, and one far from all."""
    marks = np.array([(1 << i) - 1 for i in range(20)] + [2**63 + 2**40 - 1], np.uint64)
    left, right = simhash.link_groups(np.zeros(len(marks), np.int64), marks, 1)
    assert len(left) == 19 and sorted({*left.tolist(), *right.tolist()}) == list(range(20))


def test_repeated_windows_are_cut(docs):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(unique, window=6).collect()}
    seen = set()
    for row in sorted(unique.collect(), key=lambda r: r.doc_id):
        words = words_of(row.text)
        gone = set()
        for i in range(len(words) - 5):
            key = tuple(words[i : i + 6])
            if key in seen:
                gone |= set(range(i, i + 6))
            seen.add(key)
        got = out[row.doc_id]
        assert (got.n_words, got.n_removed) == (len(words), len(gone))
        assert words_of(got.text) == [w for i, w in enumerate(words) if i not in gone]


def test_packed_pieces_hold_every_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = packing.pack(docs, lambda: encoder_of_json(path), length=64, grain=2).collect()
    run = encoder_of_json(path)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append(r)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64
    for row in docs.where("doc_id != 5").collect():
        ids = np.array([*run(row.text or ""), 0], "<u4")
        own = sorted(pieces[row.doc_id, len(ids)], key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)


def test_encoders_agree_with_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    run, library = encoder_of_json(path), Tokenizer.from_file(path)
    for text in ("a  b\n\n c", "<|endoftext|> x", "é　日本 123's don't", "  ", "", "\x1c a\x85b", "tab\t\t end "):
        assert run(text) == library.encode(text, add_special_tokens=False).ids


def test_encoding_and_decoding(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    table, library = bpe.token_bytes(read_ranks(path)), encoding_of_ranks(path)
    out = bpe.encode(docs, path).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in out)
    texts = [(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()]
    assert got == sorted((i, np.array(library.encode_ordinary(t), "<u4").tobytes()) for i, t in texts)
    assert sorted(bpe.decode(np.frombuffer(ids, "<u4"), table) for _, ids in got) == sorted(t.encode() for _, t in texts)


def test_repeated_words_by_either_way(spark):
    r = random.Random(3)
    texts = [" ".join(str(r.randint(0, top)) for _ in range(n)) for n, top in ((40, 3), (3000, 9), (200, 60), (2, 1), (6, 0))]
    out = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in out:
        words = texts[row.doc_id].split()
        at = defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i : i + 3])].append(i)
        assert row.n_repeat_words == len({i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)})


def test_rules_find_held_out_documents(spark):
    """Made-up texts; a low-quality one is full of symbols."""
    r = random.Random(4)
    rows = [(i, " ".join(f"w{r.randint(0, 999)}{'#' if i % 3 == 0 else ''}" for _ in range(80)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = quality_rules.judge(docs, docs.where("doc_id < 400").select("doc_id", "quality")).where("doc_id >= 400")
    assert all(row.kept == (row.doc_id % 3 > 0) for row in out.collect())


def test_scores_of_words(docs):
    out = mixing_lm.score_documents(docs, F.col("doc_id") % 3 == 2).collect()
    assert len(out) == docs.count()
    assert all(np.isfinite(r.score) and r.score < 0 and r.n_known <= r.n_tokens for r in out)


def test_words_of_many_texts_are_split_at_once():
    """Made-up texts with odd blanks; every text ends with a word of its own."""
    texts = [None, "", " \t", "One .\x0btwo\x1fÄ \n", "one", ". one"]
    sizes, words = mixing_lm.split_words(pa.array(texts))
    assert sizes.tolist() == [1, 1, 1, 4, 2, 3]
    assert words.dictionary.to_pylist() == [b" ", b"one", b".", "two\x1fÄ".encode()]
    assert words.indices.to_pylist() == [0, 0, 0, 1, 2, 3, 0, 1, 0, 2, 1, 0]


def test_shares_of_number_bits():
    """Made-up frequencies of 40 words; few nodes are looked up singly, many in a table."""
    uses = np.r_[0, [9] * 5, [4] * 12, [1] * 23]
    ranks, sums = np.array([0, 1, 6, 18, 41]), np.array([0, 0, 45, 93, 116])
    for place in range(6):
        for node in range(40 >> place + 1):
            both = uses[node << place + 1 : node + 1 << place + 1]
            for copies in (1, 50):
                share = mixing_lm.share_of_ones(np.full(copies, node), place, ranks, sums)
                assert np.allclose(share, both[1 << place :].sum() / both.sum())


def test_the_mixer_learns_from_every_word(spark, monkeypatch):
    """Made-up texts of 250,000 different words; the end of a text is one more."""
    heard = []

    def learn(vocabulary, table):
        heard.append(vocabulary.count())
        return mixing_lm.Mixer.new()

    monkeypatch.setattr(mixing_lm, "learn_mixer", learn)
    docs = spark.range(250).selectExpr("id doc_id", "array_join(transform(sequence(0, 999), x -> 1000 * id + x), ' ') text")
    mixing_lm.score_documents(docs, F.lit(False))
    assert heard == [250_001]


def test_word_pairs_are_counted_over_all_chunks(docs):
    texts = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3 != 2, false) flag").repartition(3)
    chunks = index_words(texts, lambda: mixing_lm.split_words, "words").withColumn("marks", F.transform("words", lambda w: F.xxhash64(w)))
    times, found = defaultdict(int), {}
    for row in chunks.join(mixing_lm.count_pairs(chunks), "chunk").collect():
        places, sizes = read_places(row.places), np.array(row.sizes)
        keys = mixing_lm.word_pairs(np.array(row.marks, np.int64), places, sizes)
        uses = np.concatenate([expand(x, np.uint64) for x in row.pairs])[np.unique(keys, return_inverse=True)[1]]
        end = 0
        for size, flag in zip(row.sizes, row.flags):
            words = [mixing_lm.END, *[bytes(row.words[i]) for i in places[end : end + size]]]
            for pair, n in zip(zip(words, words[1:]), uses[end : end + size].tolist()):
                times[pair] += flag
                assert found.setdefault(pair, n) == n
            end += size
    assert found == times


def test_every_bit_of_a_word_is_predicted_after_the_word_before():
    """Made-up counts: each word has one usual follower. The chances of all words and of a new one add up to one."""
    r, size = random.Random(9), 21
    uses = np.array([[0] + [r.choice((0, 0, 0, 2)) + 300 * (own == size - before) for own in range(1, size)] for before in range(1, size)])
    total = uses.sum(0)[1:]
    numbers = np.r_[0, 1 + np.argsort(np.argsort(-total, kind="stable"))]
    keys = np.concatenate([(np.arange(1, size, dtype=np.uint64)[i] << np.uint64(32)) + np.arange(size, dtype=np.uint64) for i in range(size - 1)])
    by_number = np.empty_like(uses)
    by_number[:, numbers] = uses
    sums = np.r_[0, 0, np.cumsum(np.sort(total)[::-1])].astype(float)
    chance = 10 ** mixing_lm.score_followers(keys, by_number.ravel(), np.arange(size + 1), sums, 0).astype(float).reshape(-1, size)
    assert np.allclose(chance.sum(1), 1, atol=1e-4)
    assert (chance.argmax(1) == by_number.argmax(1)).all() and (chance.max(1) > 0.5).all()


def test_new_words_are_spelled_once_and_then_repeated():
    """Two texts of made-up new words: 5 5 6, and 5."""
    scores = 10 ** mixing_lm.score_new(np.array([5, 5, 6, 5]), np.array([3, 1]), np.full(4, -2.0))
    assert np.allclose(scores, [0.01, 0.1 / 2, (1 - 1.1 / 3) * 0.01, 0.01])


def test_held_out_texts_are_told_from_shuffled_words(spark):
    """Made-up sentences with a fixed order of words: context makes them likelier than word counts do."""
    r = random.Random(8)
    lines = [" ".join(f"w{r.randint(0, 400)}" for _ in range(9)) for _ in range(60)]
    rows = [(i, " ".join(r.choice(lines) for _ in range(8))) for i in range(300)]
    out = mixing_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0)
    held = out.where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert held.score > 0.6 * held.base


def test_archives_round_trip(spark):
    big = "é<p>" * 400
    rows = [(1, "http://a.example/x", big), (2, "http://b.a.example/y?q#f", big), (3, None, None), (4, "no scheme", "small"), (5, "http://a.example/x", "small")]
    directory = warc_index.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    out = {r.page_id: r for r in warc_index.read_captures(directory).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (out[page].payload_bytes, out[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert out[page].refers_to == (2 if page == 1 else None) and (page == 1 or bytes(out[page].payload) == data)
    assert [r["page_id"] for r in warc_index.look_up(directory, "example,a)/x")] == [1, 5]


def test_urls(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = ["http://x.NET/q", "http://a.net/en/1", "http://s.a.net/en/", "http://a.net", None, "plain", "http://host.org/spam/7", "http://xnet/"]
    out = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [out[i].rule for i in range(8)] == ["net/", "a.net/en/", "a.net/en/", None, None, None, None, None]
    assert (out[0].host, out[0].path, out[4].host, out[5].path) == ("x.net", "/q", "", "")


def test_one_blocked_section_leaves_the_rest_of_its_host_alone(spark):
    """Made-up hosts: one blocked section, large or small, beside small clean ones; and many blocked pages side by side."""
    urls = [f"http://{host}.org/de/{name}" for host, n in (("large", 40), ("small", 20)) for name in ("a", "b") for _ in range(n // 2)]
    urls += [f"http://{host}.org/{s}" for host, n in (("large", 100), ("small", 1980)) for s in ("", *(f"part{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}/x" for i in range(n)))]
    urls += [f"http://pages.org/p{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120)]
    rules = {"large.org/de/": "block", "small.org/de/": "block"} | {f"pages.org/p{c}": "block" for c in "abcd"}
    out = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(out) == len(urls)
    assert all((r.verdict == "block") == (r.host == "pages.org" or r.path.startswith("/de/")) for r in out)


def test_top_products_match_all_products(spark):
    r = np.random.default_rng(6)
    vectors = [(i, v.tolist()) for i, v in enumerate((r.normal(size=(400, 8)) * r.uniform(1, 90, (400, 1))).astype(int))]
    vectors += [(900, vectors[3][1]), (901, None), (902, [None] * 8), (903, [1, 2])]
    out = topk.top_products(spark.createDataFrame(vectors, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5).collect()
    known = [(i, np.array(v)) for i, v in vectors if v and None not in v]
    want = []
    for i, q in known:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in known if j != i and len(v) == len(q))[:5]
            want += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, out)) == sorted(want)
