"""Cut passages that occur more than once in a corpus.

A passage is any run of ``window`` words.  Each is stood for by one short phrase
inside it, chosen by content (the least hash), so equal passages are stood for by
equal phrases.  Phrases are counted over the whole corpus, and those that recur are
marked in a Bloom filter of bounded size.  One more pass over the documents then finds
every passage whose phrase is marked, so the work grows with the corpus, not with the
corpus times its repeated text.  Neighbouring passages with the same phrase are counted
together, by hashes of all their words, and only those that truly recur are cut: a
phrase marked by chance adds a candidate, never a cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.runs import FACTORS, KEY, RUN, Tables, run_batch, run_rows, settle, span_hashes, with_keys
from ledgerloom.session import materialize, new_work_dir

WINDOW_WORDS = 35
PHRASE_WORDS = 8
# Bits of the filter for each recurring phrase, and at most; beyond that more phrases are marked by chance.
FILTER_BITS = 16
MOST_FILTER_BITS = 1 << 29
CHUNK_BITS = 1 << 19
WORD_FACTOR = 0xA0761D6478BD642F


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word's bytes; words are split at ASCII white space."""
    letters = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = (letters != 32) & ((letters < 9) | (letters > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(letters + np.uint64(1), edges[::2], edges[1::2], WORD_FACTOR)


def run_hashes(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    return span_hashes(hashes, slice(0, len(hashes) - length + 1), slice(length, None), factor)


def phrase_starts(ranks: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For each window, where the phrase that stands for it starts; ``ranks`` are the hashes of all phrases."""
    inside = np.lib.stride_tricks.sliding_window_view(ranks, window - phrase + 1)
    return inside.argmin(axis=1) + np.arange(len(inside))


def recurring_phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Phrases (their hashes) that stand for a passage at more than one place."""

    def choose(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = [np.zeros(0, np.uint64)]
                for text in batch.column(0).slice(at, 512).to_pylist():
                    hashes = word_hashes(text)
                    if len(hashes) >= window:
                        ranks = run_hashes(hashes, phrase, FACTORS[0])
                        found.append(ranks[np.unique(phrase_starts(ranks, window, phrase))])
                phrases, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(n.astype(np.int64))], ["phrase", "n"])

    return docs.select("text").mapInArrow(choose, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase")


def filter_places(phrases: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a filter that mark each phrase; ``bits`` is a power of two up to 2**32."""
    last = np.uint64(bits - 1)
    return phrases & last, (phrases >> np.uint64(32)) & last


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A Bloom filter of the phrases, as bytes; each piece of it is made by one task."""
    bits = 1 << max(CHUNK_BITS.bit_length() - 1, (FILTER_BITS * phrases.count()).bit_length())
    bits = min(bits, MOST_FILTER_BITS)

    def place(batches):
        for batch in batches:
            places = np.concatenate(filter_places(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), bits)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places // CHUNK_BITS), pa.array(places % CHUNK_BITS)], ["chunk", "place"])

    def mark(key, table):
        marks = np.zeros(CHUNK_BITS, bool)
        marks[table.column("place").to_numpy()] = True
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int64()), "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    made = phrases.mapInArrow(place, "chunk bigint, place bigint").groupBy("chunk").applyInArrow(mark, "chunk bigint, marks binary").toArrow()
    whole = np.zeros((bits // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for chunk, marks in zip(made.column("chunk").to_pylist(), made.column("marks"), strict=True):
        whole[chunk] = np.frombuffer(marks.as_buffer(), np.uint8)
    return whole.ravel()


def marked(marks: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Which phrases the filter has; a few that it was not made of are among them."""
    first, second = ((marks[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 for at in filter_places(phrases, 8 * len(marks)))
    return (first & second).astype(bool)


def candidate_runs(keyed: DataFrame, marks: np.ndarray, window: int, phrase: int) -> DataFrame:
    """Every run of windows whose phrase is marked in the filter."""
    sent = keyed.sparkSession.sparkContext.broadcast(marks)

    def locate(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc, check, text in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True):
                    hashes = word_hashes(text)
                    if len(hashes) < window:
                        continue
                    ranks = run_hashes(hashes, phrase, FACTORS[0])
                    anchors = phrase_starts(ranks, window, phrase)
                    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                    stops = np.r_[starts[1:], len(anchors)]
                    found = marked(sent.value, ranks[anchors[starts]])
                    if found.any():
                        starts, stops = starts[found], stops[found]
                        rows.append((doc, check, None, run_rows(hashes, 0, starts, stops, anchors[starts], ranks[anchors[starts]], window)))
                if rows:
                    yield run_batch(rows)

    return keyed.select(*KEY, "text").mapInArrow(locate, RUN)


def single_windows(keyed: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The given runs, split into their windows."""

    def split(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc, check, text, wanted in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True):
                    hashes = word_hashes(text)
                    starts = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in wanted])
                    none = np.zeros(len(starts), np.int64)
                    rows.append((doc, check, None, run_rows(hashes, 0, starts, starts + 1, starts, none.view(np.uint64), window)))
                if rows:
                    yield run_batch(rows)

    wanted = runs.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("wanted"))
    return keyed.select(*KEY, "text").dropDuplicates(KEY).join(wanted, KEY).select(*KEY, "text", "wanted").mapInArrow(split, RUN)


def cut_recurring_passages(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Returns doc_id, n_words, n_removed, kept (the remaining words, joined by single
    blanks) and spans (start and stop of each removed run of words).  Windows are
    judged on the texts as given, within a document too.  A null text has no words.
    Rows that repeat doc_id and text each count as a document.
    """
    spark = docs.sparkSession
    keyed = with_keys(docs)
    phrases = materialize(recurring_phrases(keyed, window, phrase))
    runs = candidate_runs(keyed, phrase_filter(phrases), window, phrase)
    tables = Tables(spark, new_work_dir(spark, "passages"))
    whole, mixed = settle(tables, tables.write(runs, "runs"))
    singles, _ = settle(tables, tables.write(single_windows(keyed, mixed, window), "windows"))
    spans = whole.union(singles).groupBy(*KEY).agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n") + window - 1).alias("stop"))).alias("spans"))

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (text or "").encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, np.array([s["start"] for s in spans or []], np.int64), 1)
                np.add.at(edge, np.array([s["stop"] for s in spans or []], np.int64), -1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode()
                runs = [{"start": int(a), "stop": int(b)} for a, b in turns.reshape(-1, 2)]
                out.append({"doc_id": doc_id, "n_words": len(words), "n_removed": int(gone.sum()), "kept": kept, "spans": runs})
            yield pa.RecordBatch.from_pylist(out, kept_schema)

    kept_schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
    joined = keyed.join(spans, KEY, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string, spans array<struct<start:bigint,stop:bigint>>")


def cut_corpus_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut recurring passages of 35 words from the whole documents table; the kept text is given by its checksum."""
    cut = cut_recurring_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
