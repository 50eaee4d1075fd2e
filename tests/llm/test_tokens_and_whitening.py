"""Best-fit packing, token links and whitening against brute-force versions over made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zonalytics.llm import best_fit, byte_tokens, token_links, whitening
from zonalytics.llm.singular import right_singular_vectors

RANDOM = np.random.default_rng(11)
WORDS = ["".join(chr(c) for c in RANDOM.integers(97, 123, n)) for n in RANDOM.integers(2, 9, 300)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    copy = prose(40)
    odd = [None, "", " ", "<|endoftext|> a<|endoftext|>", "</s> <unk> <0x41> \x00\t\n  x", "a▁b", "é日本語 🙂 don't 12345", " " * 3000]
    return odd + [copy] * 5 + [prose(n) for n in (1, 2, 30, 700, 1500)] + ["ab" * 2000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Further columns carry the names that the results use."""
    rows = [(i, t, "x", 1, b"y") for i, t in enumerate(texts)] + [(None, "no id", "x", 1, b"y")]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, id int, ids binary")


def test_byte_tokens_equal_the_tokenizer_file(folder, texts):
    path = f"{folder}/byte_bpe_50k.json"
    for special in (True, False):
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = not special
        known = byte_tokens.ByteTokenizer(path, special)
        for text in [*filter(None, texts), " " * 200_000 + "x"]:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert known.encode(text).tolist() == ids
            if not special:
                assert b"".join(known.bytes_of[i] for i in ids) == text.encode()


def check_sequences(pieces, texts, tokenizer, capacity):
    pieces["n"] = pieces["ids"].str.len() // 4
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("piece")
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist() == ids
        assert own["piece"].tolist() == list(range(-(-len(ids) // capacity)))
        assert own["start"].tolist() == (own["n"].cumsum() - own["n"]).tolist()
        assert (own["n"][1:] == capacity).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").n.cumsum() - ordered.n == ordered.offset).all()
    return pieces.groupby("sequence_id").n


def test_best_fit_keeps_documents_whole(docs, texts, folder):
    path = f"{folder}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    sums = check_sequences(best_fit.fit_documents(docs.coalesce(1), path, capacity=64).toPandas(), texts, tokenizer, 64).sum()
    assert sums.max() <= 64 and len(sums) <= -(-sums.sum() // 64) + 3
    found = best_fit.fit_documents(docs, path, capacity=64, max_documents=2, max_attention=1500, measure="dot").toPandas()
    lengths = check_sequences(found, texts, tokenizer, 64)
    assert lengths.count().max() == 2
    assert all((n * n).sum() <= 1500 or len(n) == 1 for _, n in lengths)
    assert best_fit.fit_documents(docs.limit(0), path).count() == 0


def test_best_fit_over_many_windows():
    packer = best_fit.WindowPacker(32, None, 5000, "norm")
    pieces = [(k, b"\0" * 4 * int(n)) for k, n in enumerate(RANDOM.integers(1, 33, 12_000))]
    placed = [x for p in pieces for x in packer.add(p)]
    assert len(placed) > 2000 and len(packer.waiting) < 9000  # most have left before the end
    placed += packer.finish()
    assert sorted(p for p, _, _ in placed) == pieces
    tokens = Counter()
    for (_, ids), sequence, offset in placed:
        assert tokens[sequence] == offset
        tokens[sequence] += len(ids) // 4
    assert max(tokens.values()) <= 32 and sum(tokens.values()) > 0.98 * 32 * len(tokens)


def test_each_load_goes_where_it_fits_best():
    limits, weights = np.array([10, 5, 100]), np.array([1.0, 0.5, 0.25])
    for measure in ("norm", "dot"):
        loads = np.stack([n := RANDOM.integers(1, 11, 200), np.ones_like(n), n * n], axis=1)
        bins = best_fit.best_fit(loads, limits, weights, measure)
        scaled, rests = loads / limits, []
        for i in sorted(range(200), key=lambda i: (-(scaled[i] ** 2 @ weights), i)):
            room = [b for b, r in enumerate(rests) if (r - scaled[i] > -1e-9).all()]
            if measure == "norm":
                scores = {b: (rests[b] - scaled[i]) ** 2 @ weights for b in room}
            else:
                scores = {b: rests[b] * scaled[i] @ weights for b in room}
            if not room:
                rests.append(np.ones(3))
                assert bins[i] == len(rests) - 1
            else:
                assert scores[bins[i]] <= min(scores.values()) + 1e-12
            rests[bins[i]] = rests[bins[i]] - scaled[i]


def linked_by_hand(text, tokenizer, pieces):
    """Groups of (ids of one, ids of the other) between the byte offsets where tokens of both end."""
    if not text:
        return []
    data, letters = f" {text}".encode(), byte_tokens.byte_letters()
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
        return []
    ends = []
    for tokens in (a, b):
        at, own = 0, []
        for _, x in tokens:
            at += len(x)
            own.append(at)
        ends.append(own)
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), e in zip(t, own) if start < e <= end] for t, own in zip((a, b), ends)))
        start = end
    return groups


@pytest.mark.parametrize("frequent", [0, 40, 10_000])
def test_token_links_match_brute_force(docs, texts, folder, frequent):
    a_path, b_path = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    tokenizer, pieces = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    tokenizer.encode_special_tokens = True
    groups = {i: linked_by_hand(t, tokenizer, pieces) for i, t in enumerate([*texts, "no id"])}
    links = {i: [(a, b) for g in own for a in g[0] for b in g[1]] for i, own in groups.items()}
    counts = Counter(pair for own in links.values() for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    found, pairs = token_links.linked_tokens(docs, a_path, b_path, frequent=frequent)
    assert {(r["a"], r["b"]): r["documents"] for r in pairs.collect()} == counts
    found = {len(texts) if r["doc_id"] is None else r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    for i, own in groups.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert found.pop(i) == (
            sum(len(a) for a, _ in own),
            sum(len(b) for _, b in own),
            len(own),
            len(links[i]),
            sum(counts[p] == best[p[0]] for p in links[i]),
            sum(counts[p] for p in links[i]),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        )
    assert not found
    assert groups[5] == []  # its own space sign can't be told from a space


def test_huge_groups_are_linked_in_parts(folder, monkeypatch):
    known = token_links.Aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    text = prose(200) + "ab" * 300
    whole = known.align(text)
    monkeypatch.setattr(token_links, "LINKS_AT_ONCE", 2)
    parts = known.align(text)
    assert (whole[5] == parts[5]).all() and (whole[6] == parts[6]).all() and whole[:5] == parts[:5]


def test_token_links_of_no_documents(docs, folder):
    found, pairs = token_links.linked_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert found.count() == pairs.count() == 0


def test_singular_vectors():
    turn = np.linalg.qr(RANDOM.standard_normal((9, 9)))[0]
    for matrix in (
        RANDOM.standard_normal((40, 40)),
        RANDOM.standard_normal((12, 12)) * np.logspace(0, -7, 12),
        turn @ np.diag([4.0, 4, 4, 2, 2, 1, 0.1, 0, 0]) @ turn.T,
        np.diag([3.0, 2, 2, 2, 1, 0]),
        np.zeros((3, 3)),
        np.array([[2.0]]),
    ):
        values, vectors = right_singular_vectors(matrix, 5)
        expected = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert np.allclose(values, expected, rtol=1e-12, atol=1e-14 * expected[0])
        assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-11)
        assert np.allclose(matrix.T @ matrix @ vectors, vectors * values[: vectors.shape[1]], atol=1e-13 * (expected[0] + 1))


def test_whitening_matches_a_direct_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", 2)
    base = (RANDOM.standard_normal((90, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate([*base, *[base[0]] * 40])]
    rows += [(200, None, 0.0), (201, [1.0, None], 0.0), (202, [float("nan")] * 6, 0.0), (203, [float("-inf")] * 6, 0.0), (204, [1.0], 0.0), (205, [], 0.0)]
    vectors = spark.createDataFrame([*rows, (None, base[1].tolist(), 1.0)], "vec_id long, embedding array<float>, n double")
    found = whitening.whitened_vectors(vectors).toPandas()
    x = np.floor(256 * base.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 4 * 131 and set(found.n) == {n} and found.identity_error.max() < 1e-12
    for k in range(4):
        own = found[(found.component == k + 1) & (found.vec_id < 90)].sort_values("vec_id")
        expected = (x - sums / n) @ directions[:, k] / np.sqrt(values[k])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0]), expected * np.sign(expected[0]), atol=1e-10)
        assert np.allclose(own.explained, values[k] / values.sum(), rtol=1e-12)
        assert [int(d) for d in own.deviation] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_whitening_of_large_equal_and_missing_vectors(spark):
    large = [(1, [1e15, -3e12]), (2, [5e14, 1e12]), (3, [-1e15, 7.0]), (4, [1e300, 0.0])]
    found = whitening.whitened_vectors(spark.createDataFrame(large[:3], "vec_id long, embedding array<double>"))
    x = [[int(c * 256) for c in v] for _, v in large[:3]]
    sums = [sum(c) for c in zip(*x)]
    expected = {i + 1: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r["vec_id"]: int(r["deviation"]) for r in found.collect()} == expected
    assert whitening.whitened_vectors(spark.createDataFrame(large, "vec_id long, embedding array<double>")).count() > 0
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_vectors(equal).count() == 0
    assert whitening.whitened_vectors(equal.limit(0)).count() == 0
