"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import boosting, decontamination, line_dedup, neighbours, packing, passages, quality, sharding, simhash, toxicity, url_filter

DOCS = "doc_id bigint, text string, source string, n_lines string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, a long one, empty and null ones."""
    rng = random.Random(3)
    rows = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    passage = prose(rng, 50)
    rows += [rows[0]] * 3 + [rows[1] + " end"] + [f"{prose(rng, 9)} {passage} {prose(rng, 5)}" for _ in range(3)]
    return rows + [prose(rng, 6000), "", None, None, "  \n\n ", "a  b\t c\n\n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash") for i, t in enumerate(texts)] + [(None, "no id", None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_keeps_every_token_in_gapless_sequences(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs).toPandas()
    for i, text in enumerate(texts):
        pieces = packed[packed.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (pieces.length.iloc[1:] == 2048).all()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]]
        assert rows.length.sum() <= 2048


def test_packed_sequences_give_the_ids_back(spark):
    from tokenizers import Tokenizer

    # Made-up texts that are hard to divide: blanks without end, spelled special tokens, control characters.
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x <|endoftext|> y", "\x00\x1c\x85 \u2003é 👩\u200d👧 it's\r\n\t 12½", "word " * 3000, "", None]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    packed = packing.pack_documents(docs)
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.packed_sequences(docs, packed).collect()}
    found = {i: [] for i in range(len(texts))}
    for r in packed.orderBy("doc_id", "piece").collect():
        found[r.doc_id] += ids[r.sequence_id][r.offset : r.offset + r.length].tolist()
    for i, text in enumerate(texts):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 40) for _ in range(300)), reverse=True)
    rooms, expected = [], []
    for n in lengths:
        fits = [r for r in rooms if r >= n]
        room = min(fits) if fits else 40
        if fits:
            rooms.remove(room)
        rooms.append(room - n)
        expected.append(40 - room)
    assert [offset for _, offset in packing.best_fit(lengths, 40)] == expected


def test_smallest_capacity_matches_trying_all_cuts():
    from itertools import combinations

    sizes = [5, 1, 9, 2, 2, 7, 3, 1]
    best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, 8), strict=True)) for c in combinations(range(1, 8), 2))
    assert sharding.smallest_capacity(sizes, 3) == best


def test_shards_hold_all_rows_and_keep_copies_together(docs):
    placed = sharding.shard_documents(docs, 5).toPandas()
    assert len(placed) == docs.count()
    assert placed.groupby("text_crc32").shard.nunique().max() == 1
    for _, rows in placed.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))


def test_simhash_components_match_all_pairs(docs):
    found = simhash.near_duplicates(docs.where("doc_id is not null")).toPandas().sort_values("doc_id")
    bits, label = found.bits.to_numpy().view(np.uint64), found.doc_id.to_numpy().copy()
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    for _ in range(len(label)):
        label = np.array([label[row].min() for row in near])
    assert found.component_id.tolist() == label.tolist()


def test_recurring_passages_match_counting_all_windows(docs, texts):
    cut = {r.doc_id: r for r in passages.cut_recurring_passages(docs).collect()}
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        assert cut[i].n_removed == len(gone)
        assert cut[i].kept == b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


def test_one_bounded_filter_marks_all_recurring_phrases(spark, monkeypatch):
    monkeypatch.setattr(passages, "MOST_FILTER_BITS", 1 << 20)
    phrases = spark.range(200_000).select(F.xxhash64("id").alias("phrase"))
    marks = passages.phrase_filter(phrases)
    assert 8 * len(marks) == 1 << 20
    known = phrases.toPandas().phrase.to_numpy().view(np.uint64)
    assert passages.marked(marks, known).all()
    assert passages.marked(marks, known ^ np.uint64(0x5A5A5A5A5A5A5A5A)).mean() < 0.2


def test_later_copies_of_line_runs_are_cut(spark):
    shared = "the first line of a shared run\nyes\n\nand its last line here"
    rows = [(1, f"own start\n{shared}\nown end", None, None), (2, f"{shared}\nmore", None, None), (3, "yes\nother", None, None), (4, None, None, None), (5, "", None, None)]
    out = {r.doc_id: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert out[1].text == rows[0][1]
    assert (out[2].text, out[2].n_removed) == ("more", 3)
    assert (out[3].text, out[4].text, out[5].text) == ("yes\nother", None, "")


def long_runs_seen_before(texts, min_chars):
    """Per text, the numbers of lines in a run of min_chars characters that also stands earlier, found by trying all runs."""
    seen, cut = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if run in seen and sum(map(len, run)) >= min_chars:
                    gone.update(range(start, stop))
                seen.add(run)
        cut.append(gone)
    return cut


@pytest.mark.parametrize("kinds", [3, 12, 40])
def test_cut_lines_match_trying_all_runs(spark, kinds):
    rng = random.Random(kinds)
    kind = ["".join(rng.choices("abc", k=rng.choice((1, 3, 7, 9, 19, 20, 30)))) + str(i) for i in range(kinds)]
    texts = ["\n".join(rng.choices(kind, k=rng.randint(1, 14))) for _ in range(40)]
    lines = [(i, i, at, hash(line), len(line), len(line)) for i, t in enumerate(texts) for at, line in enumerate(t.split("\n"))]
    runs = line_dedup.repeated_runs(spark.createDataFrame(lines, "doc_id bigint, doc bigint, at int, name bigint, check bigint, chars bigint")).collect()
    found = [{at for r in runs if r.doc == i for at in range(r.start, r.stop)} for i in range(len(texts))]
    assert found == long_runs_seen_before(texts, line_dedup.MIN_CHARS)
    starts = {(r.doc, r.start) for r in runs}
    assert not any((r.doc, r.stop) in starts for r in runs)


def test_runs_are_found_though_their_halves_stand_elsewhere(spark):
    texts = ["aaaaaaaa\nbbbbbbbb", "bbbbbbbb\ncccccccc", "aaaaaaaa\n \t\nbbbbbbbb\n\ncccccccc\nx", "y\naaaaaaaa\nbbbbbbbb\ncccccccc\nz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.text for r in line_dedup.dedup_lines(docs).orderBy("doc_id").collect()] == [*texts[:3], "y\nz"]


def test_short_lines_that_stand_in_many_texts_are_cut(spark):
    docs = spark.createDataFrame([(i, f"text {i}\nshare this\n" + "rare" * (i % 20 == 0)) for i in range(100)], "doc_id bigint, text string")
    kept = {r.doc_id: r.text.split("\n") for r in line_dedup.dedup_lines(docs).collect()}
    assert [i for i, lines in kept.items() if "share this" in lines] == [0]
    assert sorted(i for i, lines in kept.items() if "rare" in lines) == [0, 20, 40, 60, 80]


def test_benchmark_items_are_found_whole_and_paraphrased(spark, texts):
    item = "which river runs past the old mill near the stone bridge answer the silver brook"
    changed = item.replace("old", "ancient").replace("stone", "wooden")
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, f"{texts[2]} {item} {texts[3]}"), (901, f"{texts[4]}\n{changed.upper()}")]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(900, 1), (901, 1)}
    assert decontamination.without_leaks(docs, benchmark).count() == len(texts)


def test_paraphrase_without_its_rarest_words_is_found_among_frequent_ones(spark):
    rng = random.Random(6)
    common = list(dict.fromkeys(prose(rng, 160).split()))[:150]
    kept = rng.sample(common, 12)
    item, changed = ([*kept[:4], *rare, *kept[4:]] for rare in (["quartz", "zephyr", "onyx"], ["stone", "wind", "gem"]))
    rows = [(i, " ".join(rng.choices(common, k=200))) for i in range(500)]
    rows.append((900, " ".join(rng.choices(common, k=40) + changed + rng.choices(common, k=40))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(900, 1)]


def test_short_items_are_found_word_for_word_beside_their_answer(spark):
    texts = ["He asked: Capital of France? It is Paris.", "capital of sunny France, Paris", "the capital of France " + "or not " * 40 + "Paris", "my capital of France", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [(1, "Capital of France?", "Paris"), (2, "of France", None), (3, "Paris", None), (4, "Paris", "It is")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string, answer string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1), (0, 2), (0, 4), (2, 2), (3, 2)}


def test_items_are_found_wherever_they_stand_in_long_texts(spark):
    """Compared with a plain search for each item's words, in texts longer than a piece."""
    rng = random.Random(8)
    items = [" ".join(f"q{rng.randrange(300)}" for _ in range(n)) for n in (5, 9, 30, 70, 150)]
    texts = []
    for i in range(60):
        long = decontamination.WORDS_AT_ONCE if i % 10 == 7 else 0
        words = [f"w{rng.randrange(200)}" for _ in range(long + rng.randrange(400))]
        at = long - 20 if long else rng.randrange(len(words) + 1)
        texts.append(" ".join([*words[:at], *([items[i % 5]] if i % 3 else []), *words[at:]]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, words string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if f" {item} " in f" {t} "}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60)) - {d for d, _ in found}


def test_lines_are_cut_beside_columns_of_any_name(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, line, "a", "b", 7, 8), (2, f"own\n{line}", "c", None, 9, 0)], "doc_id bigint, text string, _cut string, _doc string, doc int, c0 int")
    assert line_dedup.dedup_lines(docs, counts=False).columns == docs.columns
    out = sorted(map(tuple, line_dedup.dedup_lines(docs).collect()))
    assert out == [(1, line, "a", "b", 7, 8, 1, 0), (2, "own", "c", None, 9, 0, 2, 1)]


def test_labels_that_are_neither_0_nor_1_are_ignored(spark, texts):
    docs = spark.createDataFrame([(i, (t or "") + " vile scum" * (i % 2)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = [(i, i % 2, i % 2) for i in range(len(texts))]
    labels, odd = (spark.createDataFrame(r, "doc_id bigint, toxic int, quality int") for r in (rows[:-4], [*rows[:-4], *((i, 2 + i % 2, -1) for i, _, _ in rows[-4:])]))
    for fit in (toxicity.fit_toxicity, lambda *known: quality.quality_score(quality.fit_quality(*known))):
        scores = [[r[0] for r in docs.orderBy("doc_id").select(fit(docs, known, F.lit(False))("text")).collect()] for known in (labels, odd)]
        assert scores[0] == pytest.approx(scores[1])


def test_neighbours_of_very_long_and_very_short_vectors(spark):
    for size in (1e140, 1e-140, 1e-170):
        rows = [(i, [size * (i + 1), size * (i % 3)]) for i in range(30)]
        found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0, 3).collect()
        score = {i: size * v[0] for i, v in rows[1:]}
        assert [r.score for r in sorted(found, key=lambda r: r.rank)] == sorted(score.values(), reverse=True)[:3]


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(rows.vec_id))
        assert np.allclose(rows.sort_values("rank").score, scores[rows.sort_values("rank").vec_id])
    assert set(found.query_id) == set(range(0, 600, 20)) and hits >= 0.9 * 300


def test_classifiers_tell_unseen_texts_apart(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 30) + (" grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows = [(i, t.upper() + "!!" if i % 3 == 0 else t, toxic, int(i % 3 != 0)) for i, t, toxic in rows] + [(400, None, None, None), (401, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    held_out = F.col("doc_id") % 5 == 0
    good = quality.quality_score(quality.fit_quality(table.select("doc_id", "text"), table, held_out))
    toxic = toxicity.fit_toxicity(table.select("doc_id", "text"), table, held_out)
    scored = table.where(held_out).select("toxic", "quality", good("text").alias("good"), toxic("text").alias("bad")).toPandas()
    known = scored.dropna()
    assert ((known.good >= 0.5) == known.quality).mean() > 0.95 and ((known.bad >= 0.5) == known.toxic).mean() > 0.95
    assert scored[["good", "bad"]].notna().all().all()


def test_boosting_without_labels_says_the_prior():
    assert boosting.fit(np.zeros((0, 3)), np.zeros(0)).predict(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_urls_follow_the_longest_rule_then_the_models(spark):
    rows = [(1, "http://A.Example.org/es/1?q"), (2, "https://x.org/"), (3, "http://notorg/"), (4, None), (5, "no scheme"), (6, "http://example.org#top")]
    rows += [(10 + i, f"http://site{i}.org/good-news/{i}") for i in range(60)] + [(100 + i, f"http://shop{i}.example.org/es/casino-{i}") for i in range(60)]
    rows += [(200, "http://site.net/good-news/77"), (201, "http://shop.net/es/casino-77")]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), url_filter.CORPUS_RULES).collect()}
    assert (out[1].host, out[1].path, out[1].rule, out[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (out[2].rule, out[3].rule, out[6].rule, out[6].path) == ("org/", None, None, "")
    assert (out[4].host, out[4].path, out[5].host) == ("", "", "") and out[4].verdict in ("allow", "block")
    assert (out[200].verdict, out[201].verdict) == ("allow", "block")


def test_url_scores_match_counting_every_character_run(spark):
    rng = random.Random(8)
    urls = ["http://" + host + "/" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)) for host in ["a.org", "b.com/de"] * 2000 + ["c.net"] * 5]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    out = {r.page_id: r.score for r in url_filter.judge_urls(rows, url_filter.CORPUS_RULES).collect()}
    learnt = [r for r in rows.select("page_id", "url", (F.pmod(F.xxhash64("url"), F.lit(url_filter.CALIBRATION_SHARE)) > 0).alias("seen")).collect() if r.seen and r.page_id < 4000]
    counts, contexts = [Counter(), Counter()], [Counter(), Counter()]
    for r in learnt:
        marked = "\n" * 5 + r.url + "\n"
        for i in range(5, len(marked)):
            counts[r.page_id % 2].update(marked[i - k : i + 1] for k in range(5))
            contexts[r.page_id % 2].update(marked[i - k : i] for k in range(5))
    for page in range(4000, 4005):
        marked, score = "\n" * 5 + urls[page] + "\n", 0.0
        for i in range(5, len(marked)):
            for side, sign in ((0, 1), (1, -1)):
                p = 1 / 256
                for k in range(5):
                    p = (counts[side][marked[i - k : i + 1]] + 2 * p) / (contexts[side][marked[i - k : i]] + 2)
                score += sign * np.log(p)
        assert abs(out[page] - score / (len(marked) - 5)) < 1e-6


def test_urls_are_judged_by_their_query_and_without_a_scheme(spark):
    rows = [(10 + i, f"http://a.org/p?topic=good-news-{i}") for i in range(200)] + [(300 + i, f"http://b.com/de/p?topic=casino-{i}") for i in range(200)]
    rows += [(1, "http://c.net/p?topic=good-news-7"), (2, "http://c.net/p?topic=casino-7"), (3, "c.net/p?topic=good-news-7"), (4, "c.net/p?topic=casino-7")]
    out = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), url_filter.CORPUS_RULES).collect()}
    assert [out[i] for i in (1, 2, 3, 4)] == ["allow", "block"] * 2


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id bigint, text string")
    for result in (packing.pack_documents(empty), sharding.shard_documents(empty, 3), simhash.near_duplicates(empty), passages.cut_recurring_passages(empty), line_dedup.dedup_lines(empty), decontamination.find_leaks(empty, benchmark)):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, "which river runs past the old mill")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_near_duplicate_stage_keeps_every_other_text(spark):
    import corpus_pipeline

    rng = random.Random(12)
    t, u, v = (prose(rng, 60) for _ in range(3))
    rows = [(5, t, "a"), (5, u, "a"), (1, t, "b"), (7, v, "c"), (7, v, "c"), (None, u, "d"), (None, None, None), (8, "", None)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string, _key string"), "").collect()
    assert sorted(r.text or "" for r in kept) == sorted([t, u, v, ""])


def test_pipeline_runs_from_tables_to_sequences(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(13)
    good, bad = ([prose(rng, 80) for _ in range(60)], [prose(rng, 80).upper() + "!!!" for _ in range(60)])
    rows = [(i, text) for i, text in enumerate(good + bad)] + [(500, good[3])]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    item = " ".join(good[7].split()[10:40])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = {r.doc_id: r.length for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The copy's only line is cut, which leaves an empty document.
    assert packed.pop(500) == 1 and set(packed) == set(range(60)) - {7}
