"""Repeated strings, clusters and the filter audit against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import centroids, filter_audit, suffix_index


def repeated_bytes(texts, window):
    """For each text, the positions covered by a window that occurs more than once anywhere."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    return [{k for i in range(len(d) - window + 1) if seen[d[i : i + window]] > 1 for k in range(i, i + window)} for d in data]


def check_cut(spark, texts, window, head, **options):
    # The column named ``check`` and the others clash with names used inside on purpose.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, check int, head string")
    cut = {r.doc_id: r for r in suffix_index.cut_repeated_strings(docs, window, head, **options).collect()}
    assert len(cut) == len(texts)
    for i, gone in enumerate(repeated_bytes(texts, window)):
        data = (texts[i] or "").encode()
        assert (cut[i].n_bytes, cut[i].n_removed) == (len(data), len(gone)), i
        assert bytes(cut[i].kept) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert len(cut[i].spans) == sum(1 for k in gone if k - 1 not in gone)


def test_repeated_strings_match_counting_all_windows(spark):
    rng = random.Random(5)

    def text(n, letters="abcdefgh é"):
        return "".join(rng.choices(letters, k=n))

    passage = text(700)
    texts = [text(rng.randint(0, 900)) for _ in range(20)]
    texts += [text(50) + passage[rng.randint(0, 300) : rng.randint(400, 700)] + text(60) for _ in range(25)]
    texts += [texts[3]] * 3 + [text(300) + passage[:250] + text(5) + passage[:250], " " * 900, "", None, "ab" * 300]
    check_cut(spark, texts, 120, 30)
    check_cut(spark, texts, 120, 30, batches=7)


def test_repeated_strings_in_texts_of_few_letters(spark):
    rng = random.Random(9)
    check_cut(spark, ["".join(rng.choices("ab", k=rng.randint(0, 200))) for _ in range(60)], 12, 4)


def test_texts_longer_than_one_stretch_are_indexed_whole(spark):
    rng = random.Random(2)
    long_text = "".join(rng.choices("abcdefghijklmnop", k=(1 << 20) + 3000))
    piece = long_text[(1 << 20) - 700 : (1 << 20) + 500]
    docs = spark.createDataFrame([(1, long_text), (2, "x" + piece + "y"), (2, None)], "doc_id bigint, text string")
    out = {(r.doc_id, r.n_bytes): r for r in suffix_index.cut_repeated_strings(docs).collect()}
    assert [(s.start, s.stop) for s in out[1, len(long_text)].spans] == [((1 << 20) - 700, (1 << 20) + 500)]
    assert (out[2, 1202].n_removed, bytes(out[2, 1202].kept)) == (1200, b"xy")


def test_sorted_arrays_merge_like_a_binary_counter(spark, tmp_path):
    levels = suffix_index.SuffixLevels(spark, str(tmp_path))
    found = [sorted(r.head for r in levels.add(spark.createDataFrame([(h,) for h in heads], "head bigint")).collect()) for heads in ([1, 2, 2], [3, 1], [4], [4, 3, 5], [9])]
    assert found == [[2], [1], [], [3, 4], []]
    assert sorted(levels.levels) == [0, 2]
    assert {r.head: r.n for r in levels.levels[2].collect()} == {1: 2, 2: 2, 3: 2, 4: 2, 5: 1}


def plain_clusters(ids, vectors, order, k, rounds):
    """Every distance measured in every round."""
    values = np.floor(256 * vectors).astype(np.int64)
    means = values[order[:k]]

    def nearest():
        d = ((values[:, None] - means[None]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        near, _ = nearest()
        means = np.stack([values[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else means[c] for c in range(len(means))])
    near, d = nearest()
    return {i: (c, x) for i, c, x in zip(ids, near.tolist(), d.tolist(), strict=True)}, means


@pytest.mark.parametrize("k", [1, 2, 7, 40, 500])
def test_clusters_match_measuring_every_distance(spark, k):
    rng = np.random.default_rng(k)
    vectors = np.round(rng.standard_normal((300, 3)) * 2 + rng.integers(0, 3, (300, 1)) * 3, 1)
    vectors[50:80] = vectors[50]
    ids = list(range(300))
    order = np.array(sorted(ids, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()))
    rows = [(i, v.tolist(), 7) for i, v in zip(ids, vectors, strict=True)]
    rows += [(900, None, 7), (901, [1.0, 2.0], 7), (902, [1.0, None, 2.0], 7), (903, [1.0, float("nan"), 2.0], 7), (904, [float("inf"), 1.0, 1.0], 7), (905, [1e200, 0.0, 0.0], 7)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, near int")
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    out = centroids.cluster_vectors(table, "embedding", first, k, 5, 3).collect()
    expected, means = plain_clusters(ids, vectors, order, k, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in out} == expected
    assert {r.inertia for r in out} == {sum(d for _, d in expected.values())}
    for r in out:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()


def test_clusters_of_no_vectors_are_empty(spark):
    table = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert centroids.cluster_vectors(table, "embedding", F.col("vec_id"), 4, 3, 2).count() == 0


def fails(text, copies):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    tests = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text or "") > 3 * len(text or ""),
        "D": any(c in "#$%&*|" for c in text or ""), "E": copies,
    }
    return {f for f, failed in tests.items() if failed}


def test_filter_audit_matches_applying_every_order(spark):
    rng = random.Random(7)

    def text():
        words = [f"w{rng.randint(0, rng.choice([60, 4000]))}" for _ in range(rng.choice([20, 210, 260]))]
        return " \t".join(w.upper() if rng.random() < 0.03 else w for w in words) + rng.choice(["", "", " 5%", "\n"])

    rows = [(i, text(), rng.choice(["en", "de", None])) for i in range(80)]
    rows += [(100 + i, rows[i % 5][1], rng.choice(["en", "", "de"])) for i in range(25)] + [(200, None, "en"), (201, "", "de"), (None, rows[0][1], "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, lang string, part string, good int")
    out = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    lowest = {}
    for i, t, _ in rows:
        if i is not None:
            lowest[t or ""] = min(i, lowest.get(t or "", i))
    documents = [(lang or "", fails(t, i is not None and i > lowest[t or ""]), marks.get(i, (False, False))) for i, t, lang in rows]
    expected = {}
    for part in {d[0] for d in documents}:
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in documents if d[0] == part]
            for step, f in enumerate(order, 1):
                lost = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = [d for d in documents if d[0] == part and f in d[1]]
                total[f] += len(lost)
                expected[part, order, step] = [len(left), len(lost), len(failing) - len(lost), sum(d[1] == {f} for d in failing), sum(d[2][0] for d in lost), sum(d[2][1] for d in lost)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(total[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in out} == expected
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).count() == 0
