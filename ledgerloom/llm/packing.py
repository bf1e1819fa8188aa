"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are tokenized once, in Arrow batches; only the lengths travel through
a shuffle.  Pieces are dealt at random into groups of bounded size, and each
group is packed by best-fit decreasing: the longest piece first, always into
the open sequence with the least room that still holds it.  A segment tree over
the remaining capacities finds that sequence in logarithmic time.  A group of
tens of thousands of pieces wastes at most about one sequence, so the split
costs next to nothing and no task grows with the corpus.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
PIECES_PER_GROUP = 50_000
TOKENIZER_FILE = "byte_bpe_50k.json"
# How the vocabulary divides a text before merging bytes.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space exhaust the stack of the faster encoder.
LONGEST_BLANK = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Texts to ids by a tokenizer file.

    Ordinary texts go through a faster encoder with the same vocabulary; those that spell a
    special token, or hold a very long blank, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [token["content"] for token in described["added_tokens"]]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in self.special}
        self.tokenizer = Tokenizer.from_file(path)
        self.ordinary = tiktoken.Encoding("corpus", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        long_blank = len(text) > LONGEST_BLANK and any(len(b) > LONGEST_BLANK for b in re.findall(r"\s+", text))
        if long_blank or any(token in text for token in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.ordinary.encode_ordinary(text)


def piece_bounds(n: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document of n ids; only the first may be shorter than ``length``."""
    first = n % length or length
    return [(0, first)] + [(s, length) for s in range(first, n, length)]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, closed by the end-of-document id, into pieces of at most ``length``.

    ``tokenizer`` is a file readable on every executor; by default the byte-level
    vocabulary in the folder that TOKENIZER_DIR names there.  Returns doc_id,
    piece, start, length, ids_crc32 (a checksum of the ids) and, on request, ids
    (unsigned, 32 bits each).  A null text counts as empty and gives one
    piece that holds the end-of-document id; a null doc_id stays null.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def cut(batches):
        encoder = Encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = array("I", [*encoder.ids(text), END_OF_DOCUMENT]).tobytes()
                    for k, (start, n) in enumerate(piece_bounds(len(ids) // 4, length)):
                        piece = ids[4 * start : 4 * (start + n)]
                        rows.append((doc_id, k, start, n, zlib.crc32(piece), piece)[: 5 + with_ids])
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)], names[: 5 + with_ids])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each length, given longest first: the tightest open bin that holds it, else a new one."""
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)  # how many open bins have a remaining capacity in the node's range
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    placed, bins = [], 0
    for n in lengths:
        node = n + leaves
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            b = open_bins[room].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            room, b = capacity, bins
            bins += 1
        placed.append((b, capacity - room))
        if left := room - n:
            open_bins[left].append(b)
            node = left + leaves
            while node:
                tree[node] += 1
                node >>= 1
    return placed


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add sequence_id and offset to rows of (doc_id, piece, start, length, ids_crc32).

    Every row is placed exactly once, repeated rows too; offsets in a sequence
    run from 0 without gaps.  An empty table gives an empty table.
    """
    pieces = materialize(pieces)
    groups = max(1, -(-pieces.count() // per_group))

    def pack(key, table):
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        placed = best_fit(table.column("length").to_pylist(), length)
        group = key[0].as_py() << 32
        table = table.drop_columns(["group"])
        table = table.append_column("sequence_id", pa.array([group + b for b, _ in placed], pa.int64()))
        return table.append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return dealt.groupBy("group").applyInArrow(pack, columns)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of each document goes: one row per piece, see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, tokenizer, length), length)


def packed_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The training sequences themselves: sequence_id and its token ids (unsigned, 32 bits each).

    Needs unique doc_ids, by which the ids of each piece are matched to its place.
    """
    ids = token_pieces(docs, tokenizer, length, with_ids=True).select("doc_id", "piece", "ids")
    placed = packed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda acc, x: F.concat(acc, x["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
