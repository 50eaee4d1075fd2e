"""Secrets, page verdicts, vector groups, benchmark passages and pipeline stages against plain versions.

All texts, credentials and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from zonalytics.llm import contamination, licences, neighbours, packing, repeats, secrets, urls

RANDOM = np.random.default_rng(21)
WORDS = ["".join(chr(c) for c in RANDOM.integers(97, 123, n)) for n in RANDOM.integers(2, 9, 500)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)


def strong_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_strong_secrets_match_plain_patterns(spark, tmp_path):
    parts = ["password", "PassWD", "secret", "ſecret", "Token", "api_key", "apikey", "toKen", '"', "'", " ", "  ", ":", "=", "\n", "\t", "é", "🙂",
             "abcdefgh", "A1b2/+_.", "short", "AKIA", "AKIAIOSFODNN7", "ABCDEF0123456789", "0123456789abcdef", "deadbeef" * 4, "-", ","]
    texts = ["".join(RANDOM.choice(parts, n)) for n in RANDOM.integers(1, 40, 600)] + [None, "", "password=" + "x" * 100_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = strong_spans(text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        count = Counter(s[3] for s in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [found[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [count[k] for k in ("assign", "access", "hex")]


def test_page_verdicts_match_a_plain_search(spark):
    hosts = ["a.com", "x.a.com", "a.net", "b.x.a.com", "c.org", "A.COM"]
    addresses = [f"http://{h}/{p}" for h in hosts for p in ("", "en/1", "en/2", "fr", "e")] + ["no address", None]
    rules = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "x.a.com", "/en/"), ("block", "net", "/fr"), ("block", "c.org", "/fr")]
    links = [tuple(str(addresses[k]) for k in RANDOM.integers(0, len(addresses) - 2, 2)) for _ in range(14)]

    def rule_of(address):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", address or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h), len(p), v == "allow", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[3:] if fits else (None, None)

    def verdict(address):
        if rule_of(address)[1]:
            return rule_of(address)[1]
        group = {address}
        while more := {x for pair in links if set(pair) & group for x in pair} - group:
            group |= more
        return "block" if any(rule_of(x)[1] == "block" for x in group) else "allow"

    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    judged = urls.judged_pages(pages, urls.rule_table(spark, rules), spark.createDataFrame(links, "a string, b string"))
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()} == {
        i: (rule_of(a)[0], verdict(a)) for i, a in enumerate(addresses)
    }


def test_vector_groups_reach_as_far_as_their_links(spark):
    """Each vector is close to the next only, so the group is found over many links."""
    angles = np.concatenate([np.arange(12) * 0.3, 5 + np.arange(3) * 0.3, [4.4]])
    order = RANDOM.permutation(len(angles))
    rows = [(int(i), [float(np.cos(a)), float(np.sin(a)), 0.0, 0.0], 1) for i, a in zip(order, angles)]
    close = {i: {j for j, w, _ in rows if np.dot(v, w) >= 0.93} for i, v, _ in rows}
    group = {i: i for i in close}
    for _ in rows:
        group = {i: min(group[j] for j in near) for i, near in close.items()}
    found = neighbours.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["component_id"], r["n_links"]) for r in found} == {i: (group[i], len(close[i]) - 1) for i in close}


@pytest.mark.parametrize("n_words", [20, 60, 150, 500])
def test_changed_benchmark_items_are_found(n_words):
    """Every window with at least 0.8 of an item's shingles in common is found, whatever the item's length."""
    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    index = contamination.BenchmarkIndex(list(enumerate(items := [prose(n_words) for _ in range(5)])))
    tried = 0
    for key, item in enumerate(items):
        for changes in range(n_words // 40 + 2):
            words = item.split()
            for place in RANDOM.choice(n_words, changes, replace=False):
                words[place] = f"new{place}"
            both = (shingles(words) & shingles(item.split())).total()
            if both / (2 * (n_words - 4) - both) >= 0.8:
                tried += 1
                assert key in index.matches(f"{prose(50)} {' '.join(words)} {prose(50)}")
    assert tried >= 5
    assert index.matches(prose(800)) == {}


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_in_parts_with_repeated_ids(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
    texts = [prose(30) for _ in range(6)]
    items = spark.createDataFrame(list(zip([1, 1, None, None, 2, 2], [*texts[:5], texts[4]])), "item_id long, text string")
    docs = spark.createDataFrame(
        [(n, f"{prose(20)} {t} {prose(9)}") for n, t in enumerate(texts)] + [(6, None), (7, "")], "doc_id long, text string")
    found = contamination.benchmark_passages(docs, items).collect()
    expected = [(0, 1), (1, 1), (2, None), (3, None), (4, 2), (4, 2)]
    assert sorted(((r["doc_id"], r["item_id"]) for r in found), key=str) == sorted(expected, key=str)
    assert sorted(r["doc_id"] for r in contamination.without_benchmark(docs, items).collect()) == [5, 6, 7]


def test_leaves_shared_before(monkeypatch):
    monkeypatch.setattr(neighbours, "LEAVES_AT_ONCE", 3)
    leaves = [sorted(RANDOM.choice(40, 5, replace=False).tolist()) for _ in range(30)]
    shared = neighbours._share_earlier(pa.array(leaves), 25)
    for a, b in np.argwhere(~np.eye(30, dtype=bool)):
        assert shared[a, b] == any(leaf < 25 for leaf in set(leaves[a]) & set(leaves[b]))


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    item = prose(40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean, secret = prose(80), "password = abcdefgh1234"
    rows = [(1, clean, 1), (2, f"{prose(9)} {item}", 2), (3, f"é {secret} end", 3), (4, None, None), (5, "", 0), (1, clean, 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r["doc_id"] != 2)
    redacted = corpus_pipeline.redact_secrets(spark, kept, str(tmp_path))
    assert redacted.columns == docs.columns
    changed = [tuple(r) for r in redacted.collect()]
    assert sorted(changed, key=str) == sorted([(3, "é [assign] end", 14) if r[0] == 3 else r for r in rows if r[0] != 2], key=str)
    assert corpus_pipeline.pack(spark, redacted, "").select("doc_id").distinct().count() == 5


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    items = spark.createDataFrame([], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    results += [licences.licence_notices(docs), repeats.without_repeats(docs), contamination.benchmark_passages(docs, items)]
    results += [secrets.linked_secrets(docs), packing.pack_documents(docs, packing.default_tokenizer())]
    results += [neighbours.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results += [urls.judged_pages(pages, urls.rule_table(spark), urls.page_links(pages))]
    assert [r.count() for r in results] == [0] * len(results)
