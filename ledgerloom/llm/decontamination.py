"""Find documents that hold benchmark items, word for word or paraphrased.

Documents are read as overlapping passages of 32 words.  A randomised singular
value decomposition of the passages' TF-IDF matrix, summed over the whole corpus
by Spark, gives a latent space in which words that occur together lie together.
Passages whose direction there is close to an item's are candidates.  Each is then
compared with the item by their longest common word sequence; a paraphrase, which
keeps less of it, must also contain the item's answer.

Each item is searched by all its words that the corpus holds, weighted by inverse
document frequency, so a paraphrase is found by what it keeps even where its rarest
words are replaced.  Items of fewer than five words have too little direction of
their own and are searched word for word.

Texts are split once: a table in the shared work folder keeps each as numbers of
the items' words, and every later step reads that.  Only word counts and vectors of
the items' vocabulary, never texts, leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import new_work_dir

BLOCK_WORDS = 16  # a passage is two neighbouring blocks
PART_WORDS = 64  # longer items are searched in parts of so many words
DIMENSIONS = 96
BACKED_BY = 100  # a dimension that fewer passages make up is hardly stretched: it may be one text's wording
MIN_COSINE = 0.3
SHORT_ITEM = 5  # items of fewer words are searched word for word
VERBATIM = 0.8  # share of an item's words, in order, that makes a leak
PARAPHRASE = 0.6  # share that makes a leak if the answer is there too
ANSWER_WORDS = 3  # an item without an answer column ends in its answer
ITEMS_AT_ONCE = 5_000
WORDS_AT_ONCE = 2048 * BLOCK_WORDS  # texts are worked on in pieces, so a long one needs no more memory
ADDED_AT_ONCE = 16
MARKS = b".,;:!?\"'()[]{}<>*#$%&|-_"


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z) without punctuation marks."""
    return (text or "").encode().lower().translate(None, MARKS).split()


@dataclass
class Item:
    item_id: int | None
    words: list
    answer: list

    def says_something(self) -> bool:
        """A lone word without an answer is no question: any text may hold it."""
        return len(self.words) > 1 or bool(self.words and self.answer)


def read_items(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The benchmark in parts of bounded size, without items that say nothing."""
    parts = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for i in range(parts):
        rows = benchmark.where(part == i).select("item_id", "text", answer.alias("answer")).collect()
        items = [Item(r.item_id, words_of(r.text), words_of(r.answer)) for r in rows]
        if items := [item for item in items if item.says_something()]:
            yield items


def word_numbers(vocabulary: dict[bytes, int]) -> Callable[[str], Column]:
    """A column function from text to its words' numbers (32-bit, -1: not in the vocabulary)."""

    @F.arrow_udf(T.BinaryType())
    def number(texts: pa.Array) -> pa.Array:
        words = (words_of(t.as_py()) for t in texts)
        return pa.array([np.fromiter(map(vocabulary.get, w, repeat(-1)), np.int32, len(w)).tobytes() for w in words], pa.binary())

    return number


@dataclass
class Piece:
    text: int
    start: int
    words: np.ndarray


def in_pieces(texts: list[np.ndarray], shared: int = 0) -> Iterator[list[Piece]]:
    """Groups of texts of bounded size; longer texts are cut, each piece sharing some words with the next."""
    group, size = [], 0
    for i, words in enumerate(texts):
        for start in range(0, len(words), WORDS_AT_ONCE):
            group.append(Piece(i, start, words[start : start + WORDS_AT_ONCE + shared]))
            size += len(group[-1].words)
            if size >= WORDS_AT_ONCE:
                yield group
                group, size = [], 0
    if group:
        yield group


def numbers_in(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(words, np.int32) for words in column.to_pylist()]


def find_words(pieces: list[Piece]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``pieces`` use the vocabulary: word numbers, the blocks they are in, and each piece's first block.

    Blocks are numbered through; an empty one ends each piece, so no passage reaches into the next.
    """
    sizes = np.array([len(p.words) for p in pieces])
    first = np.r_[0, np.cumsum(sizes // BLOCK_WORDS + 2)[:-1]]
    words = np.concatenate([p.words for p in pieces])
    places = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known = words >= 0
    return words[known], (places // BLOCK_WORDS + np.repeat(first, sizes))[known], first


def sum_runs(table: np.ndarray, rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sums of ``table[rows]`` over runs of ``rows``, each from its ``start`` to the next.

    The first rows of all runs are added up at once, then the second ones, and so
    on; long runs are summed in parts first.
    """
    sizes = np.diff(np.r_[start, len(rows)])
    if sizes.max(initial=0) > ADDED_AT_ONCE:
        parts = -(-sizes // ADDED_AT_ONCE)
        ends = np.cumsum(parts)
        within = np.arange(ends[-1]) - np.repeat(ends - parts, parts)
        sums = sum_runs(table, rows, np.repeat(start, parts) + within * ADDED_AT_ONCE)
        return sum_runs(sums, np.arange(len(sums)), ends - parts)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = start[order], sizes[order]
    sums = table[rows[start]]
    for i in range(1, sizes.max(initial=0)):
        longer = np.searchsorted(-sizes, -i)
        sums[:longer] += table[rows[start[:longer] + i]]
    result = np.empty_like(sums)
    result[order] = sums
    return result


def passage_sums(table: np.ndarray, words: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block of every passage with words, and the sum of its words' rows of ``table``."""
    start = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    used, sums = blocks[start], sum_runs(table, words, start)
    passages = np.union1d(used, used - 1)
    total = np.zeros((len(passages), *table.shape[1:]), table.dtype)
    total[np.searchsorted(passages, used)] += sums
    total[np.searchsorted(passages, used - 1)] += sums
    return passages, total


def _sum_over_texts(texts: DataFrame, compute: Callable[[list[Piece]], tuple[np.ndarray, np.ndarray]], rows: int, columns: int) -> np.ndarray:
    """A table of sums: ``compute`` gives, for some texts, distinct row numbers and what to add to those rows.

    Every task adds up its own texts before Spark adds up the tasks.
    """
    names = [f"d{i}" for i in range(columns)]

    def run(batches):
        sums, seen = np.zeros((rows, columns)), np.zeros(rows, bool)
        for batch in batches:
            for pieces in in_pieces(numbers_in(batch.column(0))):
                used, values = compute(pieces)
                sums[used] += values
                seen[used] = True
        used = np.flatnonzero(seen)
        for at in range(0, len(used), 4096):
            part = used[at : at + 4096]
            yield pa.RecordBatch.from_pydict({"row": part} | {c: sums[part, i] for i, c in enumerate(names)})

    parts = texts.select("words").mapInArrow(run, "row bigint, " + ", ".join(f"{c} double" for c in names))
    total = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    table = np.zeros((rows, columns))
    for i, c in enumerate(names):
        table[total.column("row").to_numpy(), i] = total.column(c).to_numpy()
    return table


def block_counts(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many blocks of all texts each of ``size`` words occurs, and how many blocks there are."""

    def count(pieces):
        words, blocks, _ = find_words(pieces)
        seen = np.bincount(np.unique(blocks * size + words) % size, minlength=size)
        used = np.flatnonzero(seen)
        return np.r_[used, size], np.r_[seen[used], sum(-(-len(p.words) // BLOCK_WORDS) for p in pieces)][:, None]

    counts = _sum_over_texts(texts, count, size + 1, 1)[:, 0]
    return counts[:-1], int(counts[-1])


def latent_space(texts: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A row for each word: its place in the leading singular subspace of all unit-length passages.

    Random directions are multiplied by the passage matrix and its transpose, in
    one pass; the same seed gives the same space.  Each dimension is divided by about
    its singular value, so what most passages share does not make them all alike.
    """
    size = min(dimensions, len(weights))
    directions = np.random.default_rng(7).standard_normal((len(weights), size))
    random = np.column_stack([weights[:, None] * directions, weights**2]).astype(np.float32)

    def multiply(pieces):
        words, blocks, _ = find_words(pieces)
        if not len(words):
            return words, np.zeros((0, size))
        passages, sums = passage_sums(random, words, blocks)
        product = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-30)
        used, place = np.unique(blocks, return_inverse=True)
        both = product[np.searchsorted(passages, used)] + product[np.searchsorted(passages, used - 1)]
        order = np.argsort(words, kind="stable")
        start = np.flatnonzero(np.r_[True, np.diff(words[order]) > 0])
        return words[order][start], sum_runs(both, place[order], start)

    product = weights[:, None] * _sum_over_texts(texts, multiply, len(weights), size)
    middle = directions.T @ product
    values, vectors = np.linalg.eigh((middle + middle.T) / 2)
    kept = values > 1e-6 * values.max(initial=0)
    basis, singular, _ = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return (weights[:, None] * basis / np.sqrt(singular**2 + BACKED_BY)).astype(np.float32)


def common_sequence(item: list, words: list) -> int:
    """Length of the longest sequence of words that both hold in the same order, kept as bits of one integer."""
    places: dict = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    everywhere = (1 << len(item)) - 1
    rows = everywhere
    for w in words:
        if hit := places.get(w, 0) & rows:
            rows = (rows + hit | rows - hit) & everywhere
    return len(item) - rows.bit_count()


def overlap(item: Item, words: list) -> float:
    """Share of the item's words that ``words`` hold in order; 0 unless that makes a leak."""
    if sum(map(set(words).__contains__, item.words)) < PARAPHRASE * len(item.words):
        return 0.0
    share = common_sequence(item.words, words) / len(item.words)
    answer = item.answer or item.words[-ANSWER_WORDS:]
    answered = common_sequence(answer, words) == len(answer)
    return share if share >= VERBATIM or (share >= PARAPHRASE and answered) else 0.0


class SharedWords:
    """Rules out pairs of item and place that share too few words, many pairs at once.

    A word and an item together point to a slot, whose bits say at which places of
    the item the word stands.  Pairs that meet in a slot add bits, so a
    leak is never ruled out.
    """

    def __init__(self, items: list[Item]):
        self.sizes = np.array([len(item.words) for item in items])
        pairs = [(i, w, 1 << at % 64) for i, item in enumerate(items) for at, w in enumerate(item.words)]
        owners, words, bits = (np.array(column, dtype) for column, dtype in zip(zip(*pairs, strict=True), (np.int64, np.int64, np.uint64), strict=True))
        self.last_slot = (1 << (8 * len(pairs)).bit_length()) - 1
        self.bits = np.zeros(self.last_slot + 1, np.uint64)
        np.bitwise_or.at(self.bits, self.slots(words) + self.slots(owners * 7919) & self.last_slot, bits)
        self.needed = PARAPHRASE * self.sizes / -(-self.sizes // 64)

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        return numbers * 0x9E3779B1 >> 7 & self.last_slot

    def enough(self, text: np.ndarray, start: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which pairs to compare: passages from ``start`` in ``text`` and item numbers, ordered by item size."""
        kept = np.zeros(len(start), bool)
        if not len(start):
            return kept
        reach = 2 * BLOCK_WORDS + int(self.sizes[items].max())
        cut = max(0, int(start.min()) - reach)
        slots, start = self.slots(text[cut : int(start.max()) + reach].astype(np.int64)), start - cut
        for a in range(0, len(start), 1024):
            at, which = start[a : a + 1024], items[a : a + 1024]
            margin = int(self.sizes[which].max())
            held = np.zeros(len(at), np.uint64)
            for step in range(-margin, 2 * BLOCK_WORDS + margin, 64):
                places = np.clip(at[:, None] + np.arange(step, min(step + 64, 2 * BLOCK_WORDS + margin)), 0, len(slots) - 1)
                held |= np.bitwise_or.reduce(self.bits[slots[places] + self.slots(which * 7919)[:, None] & self.last_slot], axis=1)
            kept[a : a + 1024] = np.bitwise_count(held) >= self.needed[which] - 1e-9
        return kept


def phrase_finder(items: list[tuple[int, Item]]) -> Callable[[np.ndarray], Iterator[int]]:
    """A function from a text's word numbers to the (numbered) short items that stand in it word for word.

    An item's answer, if it has one, must follow or precede it within a passage's length.
    """
    by_size: dict[int, dict[tuple, list[tuple[int, list]]]] = {}
    for i, item in items:
        by_size.setdefault(len(item.words), {}).setdefault(tuple(item.words), []).append((i, item.answer))
    opening = {size: np.unique([words[0] for words in phrases]) for size, phrases in by_size.items()}
    around = 2 * BLOCK_WORDS

    def find(text: np.ndarray) -> Iterator[int]:
        for size, phrases in by_size.items():
            for at in np.flatnonzero(np.isin(text[: max(0, len(text) - size + 1)], opening[size])).tolist():
                for i, answer in phrases.get(tuple(text[at : at + size].tolist()), ()):
                    beside = [text[max(0, at - around) : at].tolist(), text[at + size : at + size + around].tolist()]
                    if any(common_sequence(answer, words) == len(answer) for words in beside):
                        yield i

    return find


def number_texts(docs: DataFrame, items: list[Item], *columns: Column) -> tuple[DataFrame, list[Item]]:
    """``columns`` of the documents with their texts as word numbers, written to the work folder, and the items likewise."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for item in items for w in item.words + item.answer}))}
    out = new_work_dir(docs.sparkSession, "word-numbers")
    docs.select(*columns, word_numbers(vocabulary)("text").alias("words")).write.parquet(out)
    numbered = [Item(item.item_id, [vocabulary[w] for w in item.words], [vocabulary[w] for w in item.answer]) for item in items]
    return docs.sparkSession.read.parquet(out), numbered


def leak_finder(texts: DataFrame, items: list[Item]) -> Callable[[str], Column]:
    """A column function from word numbers to leaks, an array of (item_id, overlap), for one part of a benchmark.

    ``texts`` is the corpus that word counts and the latent space are taken from.
    """
    counts, blocks = block_counts(texts, 1 + max(w for item in items for w in item.words + item.answer))
    long = [(i, item) for i, item in enumerate(items) if len(item.words) >= SHORT_ITEM]
    phrases = phrase_finder([(i, item) for i, item in enumerate(items) if len(item.words) < SHORT_ITEM])
    parts = [(i, item.words[a : a + PART_WORDS]) for i, item in long for a in range(0, len(item.words), PART_WORDS)]
    weight = np.where(counts > 0, np.log((blocks + 2) / (counts + 1)), 0)
    if parts:
        space = latent_space(texts, weight)
        wanted = np.stack([space[sorted(set(words))].sum(axis=0) for _, words in parts])
        wanted /= np.maximum(np.linalg.norm(wanted, axis=1), 1e-30)[:, None]
        item_of, shared = np.array([i for i, _ in parts]), SharedWords(items)

    def search(texts: list[np.ndarray]) -> list[dict[int, float]]:
        leaks: list[dict[int, float]] = [dict.fromkeys(phrases(text), 1.0) for text in texts]
        for pieces in in_pieces(texts, BLOCK_WORDS) if parts else ():
            words, at, first = find_words(pieces)
            if not len(words):
                continue
            passages, vectors = passage_sums(space, words, at)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-30)[:, None]
            near, which = np.nonzero(vectors @ wanted.T >= MIN_COSINE)
            near, which = passages[near], item_of[which]
            order = np.argsort(shared.sizes[which], kind="stable")
            near, which = near[order], which[order]
            owners = np.searchsorted(first, np.maximum(near, 0), side="right") - 1
            own = np.array([[p.text, p.start] for p in pieces])[owners]
            start = own[:, 1] + (near - first[owners]) * BLOCK_WORDS
            used = range(pieces[0].text, pieces[-1].text + 1)
            offsets = np.cumsum([0, *(len(texts[i]) for i in used)])
            enough = shared.enough(np.concatenate([texts[i] for i in used]), offsets[own[:, 0] - used.start] + start, which)
            for text, begin, i in zip(own[enough, 0].tolist(), start[enough].tolist(), which[enough].tolist(), strict=True):
                if leaks[text].get(i, 0) < 1:
                    margin = len(items[i].words)
                    around = texts[text][max(0, begin - margin) : max(0, begin + 2 * BLOCK_WORDS + margin)]
                    if share := overlap(items[i], around.tolist()):
                        leaks[text][i] = max(share, leaks[text].get(i, 0))
        return leaks

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("overlap", T.DoubleType())])))
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"item_id": items[i].item_id, "overlap": share} for i, share in sorted(leaks.items())] for leaks in search(numbers_in(texts))]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())])))

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, overlap (share of the item's words).

    ``benchmark`` has item_id, text and, if known, answer.  Null texts match
    nothing, nor do items of one word without an answer.  Items of two to four words
    must stand in the text word for word, with their answer close by if it is known.
    Repeated documents and items each give their rows.  Either table may be empty.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, overlap double")
    for part in read_items(benchmark):
        texts, items = number_texts(docs, part, F.col("doc_id").cast("long").alias("doc_id"))
        leaks = texts.select("doc_id", leak_finder(texts, items)("words").alias("leaks"))
        found = found.union(leaks.select("doc_id", F.inline("leaks")))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null and empty texts stay."""
    kept = docs
    for part in read_items(benchmark):
        texts, items = number_texts(kept, part, F.struct(*[kept[f"`{c}`"] for c in kept.columns]).alias("doc"))
        kept = texts.where(F.size(leak_finder(texts, items)("words")) == 0).select("doc.*")
    return kept


def corpus_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search the whole documents table for the items of the benchmark table."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
