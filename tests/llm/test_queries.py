"""The corpus queries over stored tables, against brute-force versions; all rows are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from reelhouse.llm import queries
from reelhouse.llm.tokens import encoding_of_ranks

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
WORD = re.compile("[^\x20\x09-\x0d]+")
ALL = [
    queries.line_classes, queries.archived_pages, queries.documents_without_repeats, queries.packed_documents, queries.judged_urls,
    queries.nearest_embeddings, queries.document_groups, queries.document_quality, queries.encoded_documents, queries.document_scores,
    queries.benchmark_matches, queries.stored_ids, queries.mined_negatives,
]


def texts() -> dict[int, str | None]:
    r = random.Random(21)
    names = ["sun", "Rain", "été", "wind", "日本", "fog#", "ICE", "x|1", "storm", "a b", "\x1cq"]
    base = [" ".join(r.choice(names) for _ in range(r.randint(22, 90))) for _ in range(14)]
    rows = [None, "", " \n\t", "one", *base, base[2], base[3] + " end", base[4].replace(" ", "\n"), f"{base[5]}\n{base[6]}\n{base[5]}", "a a a a\n" * 30]
    return {3 * i + 1: t for i, t in enumerate(rows)}


def store(spark, rows: dict[str, list]) -> str:
    folder = tempfile.mkdtemp(prefix="reelhouse-queries-")
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    r = random.Random(22)
    vectors = [(i, [r.gauss(0, 1) for _ in range(6)], i % 3) for i in range(160)]
    vectors += [(200, None, 1), (250, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (300, [math.nan] * 6, 1), (350, vectors[7][1], None)]
    urls = ["http://A.Example.com/de/x?q", "https://example.com/fr", "http://x.net", "http://example.net/en/1#f", "http://badexample.com/de/", "http://s.org/fr/a",
            "org/fr/", None, "", "://", "ftp://NET/?a", "http://é.org?/fr/"]
    return store(spark, {
        "documents": [(i, t, "en", "made up", 0) for i, t in texts().items()],
        "embeddings": vectors,
        "pages": [(i, u, None) for i, u in enumerate(urls)],
        "labels": [(i, i % 2, 0) for i in texts()],
    })


@pytest.mark.parametrize("query", ALL, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, query):
    assert query(spark, store(spark, {})).collect() == []


def test_repeated_passages(spark, folder):
    seen, want = set(), {}
    for doc_id, text in sorted(texts().items()):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc_id] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, folder).collect()}
    assert got == want and any(removed for _, removed, _ in want.values())


def test_pieces_and_stored_ids(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts().items()}

    def checksum(part: list[int]) -> int:
        return zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))

    pieces, filled, covered = queries.packed_documents(spark, folder).collect(), Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        whole = [*ids[p.doc_id], 0]
        assert p.offset == filled[p.sequence_id] and p.doc_tokens == len(whole)
        assert p.ids_crc32 == checksum(whole[p.start : p.start + p.length])
        filled[p.sequence_id] += p.length
        covered.update((p.doc_id, at) for at in range(p.start, p.start + p.length))
    assert covered == Counter((i, at) for i, x in ids.items() for at in range(len(x) + 1)) and max(filled.values()) <= 1024
    start, want = 0, []
    for doc_id, own in sorted(ids.items()):
        want.append((doc_id, start, len(own) + 1, checksum([*own, 2])))
        start += len(own) + 1
    assert sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in queries.stored_ids(spark, folder).collect()) == want


def test_rules_of_urls(spark, folder):
    for row in queries.judged_urls(spark, folder).join(spark.read.parquet(f"{folder}/pages.parquet"), "page_id").collect():
        _, found, rest = (row.url or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [r for r in queries.URL_RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == queries.URL_RULES[rule] if rule else row.verdict in ("allow", "block")


def test_nearest_embeddings(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for i in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    got = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_document_groups(spark, folder):
    marks = {}
    for doc_id, text in texts().items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.document_groups(spark, folder).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_document_quality(spark, folder):
    for row in queries.document_quality(spark, folder).collect():
        text = texts()[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_encoded_documents(spark, folder):
    library = encoding_of_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    want = {}
    for doc_id, text in texts().items():
        ids = library.encode_ordinary(text or "")
        want[doc_id] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.encoded_documents(spark, folder).collect()}
    assert got == want


def test_document_scores(spark, folder):
    tokens = {i: [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for i, t in texts().items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(counts.values())
    for row in queries.document_scores(spark, folder).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[row.doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
