"""Byte-level BPE over a corpus that encodes each distinct word once.

Splitting texts into pre-tokens is cheap and merging bytes is not, while most
pre-tokens repeat.  So each block of texts is turned into its distinct words
and the positions where they stand.  The words of all blocks meet by hash, are
encoded once each and go back to their blocks, where the positions put the ids
in order.  Words, positions and ids travel as compressed columns, one row for
each block or part of a block, which keeps the shuffles smaller than the texts.
A block is shuffled once and read from there twice: for its words and, when their
ids are known, for its positions.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.text import whole_text
from contrail.sources.tables import read_table

#: Characters of the Unicode property White_Space.
SPACE = (r"\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
         r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
#: A character that Unicode reserves as never being text; it marks the cuts.
CUT = "﷐"
#: White space before a word gives its last character to what follows.
LAST_SPACE = rf"([{SPACE}])([{SPACE}][^{SPACE}])"
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
             rf"| ?[^{SPACE}\p{{L}}\p{{N}}\x{{FDD0}}]+|[{SPACE}]+")
#: The same split for a text that holds the cut character itself.
WHOLE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

BLOCK_BYTES = 8 * 1024 * 1024
#: Ids that are spelled out at a time.
SLICE_IDS = 1_000_000
#: Words that a task remembers before it starts its memory anew.
KNOWN_WORDS = 2_000_000


@functools.lru_cache(maxsize=2)
def _ranks(table: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoding(table: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=_ranks(table),
                             special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(table: bytes) -> pa.Array:
    ranks = _ranks(table)
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _pack(values: np.ndarray) -> bytes:
    """Unsigned integers as compressed byte planes, lowest first."""
    values = values.astype("<u4", copy=False)
    planes = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    columns = values.view(np.uint8).reshape(-1, 4)[:, :planes].T
    return bytes([planes]) + zstandard.ZstdCompressor(level=3).compress(columns.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = packed[0]
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[1:]), np.uint8)
    out = np.zeros((len(columns) // planes, 4), np.uint8)
    out[:, :planes] = columns.reshape(planes, -1).T
    return out.view("<u4").ravel()


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of some texts in order, and how many each text has."""
    marked = pc.match_substring(texts, CUT)
    if pc.any(marked).as_py():
        import regex
        split = regex.compile(WHOLE_PATTERN).findall
        lists = [split(text) for text in texts.to_pylist()]
        return (pa.array([t for tokens in lists for t in tokens], pa.large_string()),
                np.array([len(tokens) for tokens in lists], np.int64))
    texts = texts.cast(pa.large_string())
    texts = pc.replace_substring_regex(texts, LAST_SPACE, rf"\1{CUT}\2")
    tokens = pc.split_pattern(pc.replace_substring_regex(texts, PRE_TOKEN, rf"\0{CUT}"), CUT)
    owner, flat = pc.list_parent_indices(tokens), pc.list_flatten(tokens)
    real = pc.not_equal(flat, "")
    counts = np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))
    return flat.filter(real), counts


def _slices(batch: pa.RecordBatch, lengths: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ``lengths`` add up to about ``most``; a longer row stands alone.

    Memory of the run before is given back first, since several Python workers
    of one executor hold theirs at the same time.
    """
    ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def _block(batch: pa.RecordBatch, parts: int) -> dict:
    """Words by part, and the positions that rebuild the texts."""
    tokens, counts = split_texts(batch.column("text"))
    words = tokens.dictionary_encode()
    index = words.indices.to_numpy()
    order = np.argsort(-np.bincount(index, minlength=len(words.dictionary)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    spelled = words.dictionary.take(pa.array(order)).cast(pa.large_binary())
    part = (pd.util.hash_array(spelled.to_numpy(zero_copy_only=False), categorize=False)
            % np.uint64(parts)).astype(np.uint32) if len(order) else np.zeros(0, np.uint32)
    rows = []
    for p in np.unique(part):
        own = spelled.filter(pa.array(part == p))
        lengths = pc.binary_length(own).to_numpy().astype(np.uint32)
        letters = zstandard.ZstdCompressor(level=3).compress(b"".join(own.to_pylist()))
        rows.append({"part": int(p), "lengths": _pack(lengths), "letters": letters})
    return {"keys": batch.column("key"), "counts": _pack(counts), "positions": _pack(rank[index]),
            "part_of": _pack(part), "parts": rows}


def _block_id(task: int, number: int, block: dict) -> bytes:
    """An id that changes with a block's words, so that ids can only meet the words they were made for."""
    told = hashlib.sha256(b"%d %d " % (task, number) + block["part_of"])
    for row in block["parts"]:
        told.update(row["lengths"])
        told.update(row["letters"])
    return told.digest()


def _to_blocks(parts: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        number = 0
        for batch in batches:
            for rows in _slices(batch, pc.binary_length(batch.column("text")), BLOCK_BYTES):
                block = _block(rows, parts)
                keys = block.pop("keys").to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"block": _block_id(task, number, block), "keys": keys, **block}], schema=schema)
                number += 1
    return run


def _words_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of each block's words."""
    for batch in batches:
        parts = batch.column("parts")
        rows = pc.list_flatten(parts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("block").take(pc.list_parent_indices(parts)),
             *[pc.struct_field(rows, name) for name in ("part", "lengths", "letters")]],
            names=["block", "part", "lengths", "letters"])


def _encode_words(table, pattern: str, schema: pa.Schema):
    """Ids of each row's words; a word that came before is not encoded again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(table.value, pattern).encode_ordinary
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                letters = zstandard.ZstdDecompressor().decompress(row["letters"])
                ends = np.cumsum(_unpack(row["lengths"]), dtype=np.int64).tolist()
                ids, start = [], 0
                for end in ends:
                    word = letters[start:end]
                    start = end
                    found = known.get(word)
                    if found is None:
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        found = known[word] = encode(word.decode())
                    ids.append(found)
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "part": row["part"],
                    "n_ids": _pack(np.fromiter(map(len, ids), np.uint32, len(ids))),
                    "ids": _pack(np.fromiter((i for word in ids for i in word), np.uint32))}],
                    schema=schema)
    return run


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _assemble(key: str, schema: pa.Schema):
    """Put the ids of a block's words where its positions say."""
    def run(blocks: pa.Table, words: pa.Table) -> pa.Table:
        out = []
        parts = sorted(words.to_pylist(), key=lambda row: row["part"])
        for block in blocks.drop_columns("parts").to_pylist():
            if len(parts) != len(np.unique(_unpack(block["part_of"]))):
                raise RuntimeError("the texts changed while they were encoded; store them first")
            lengths = np.concatenate([np.zeros(0, np.int64), *[_unpack(p["n_ids"]) for p in parts]])
            ids = np.concatenate([np.zeros(0, np.uint32), *[_unpack(p["ids"]) for p in parts]])
            starts = np.cumsum(lengths) - lengths
            place = np.empty(len(lengths), np.int64)
            place[np.argsort(_unpack(block["part_of"]), kind="stable")] = np.arange(len(lengths))
            at = place[_unpack(block["positions"])]
            lengths, starts = lengths[at].astype(np.int64), starts[at].astype(np.int64)
            counts = _unpack(block["counts"])
            word_ends = np.concatenate([[0], np.cumsum(lengths)])
            text_ends = word_ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
            flat = pa.array(ids[_gather(starts, lengths)].astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(text_ends.astype(np.int32)), flat)
            out.append(pa.Table.from_arrays(
                [pa.array(block["keys"], schema.field(key).type), lists], schema=schema))
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(out) if out else schema.empty_table()
    return run


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``(key, ids)`` of every whole text, as the rank file's tokenizer gives them.

    A null or empty text has no ids.  Rows with equal or null keys stay apart,
    and other columns of the input are ignored.  The rank file holds one token
    and its rank a line; it is read by Spark's driver and sent to the tasks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    spark = docs.sparkSession
    with open(rank_file, "rb") as lines:
        table = spark.sparkContext.broadcast(lines.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), whole_text().alias("text"))
    key_type = rows.schema["key"].dataType
    part_type = T.StructType().add("part", "integer").add("lengths", "binary").add("letters", "binary")
    block_type = (T.StructType().add("block", "binary").add("keys", T.ArrayType(key_type))
                  .add("counts", "binary").add("positions", "binary").add("part_of", "binary")
                  .add("parts", T.ArrayType(part_type)))
    blocks = rows.mapInArrow(_to_blocks(parts, to_arrow_schema(block_type)), block_type)
    # Both uses below take whole rows: if one took fewer columns, Spark would shuffle the blocks twice.
    blocks = blocks.repartition(parts, "block")
    word_type = (T.StructType().add("block", "binary").add("part", "integer").add("n_ids", "binary")
                 .add("ids", "binary"))
    words = (blocks.mapInArrow(_words_of_blocks, "block binary, part int, lengths binary, letters binary")
             .repartition(parts, "part")
             .mapInArrow(_encode_words(table, r"(?s).+", to_arrow_schema(word_type)), word_type))
    out_type = T.StructType().add(key, key_type).add("ids", T.ArrayType(T.IntegerType()))
    return (blocks.groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(_assemble(key, to_arrow_schema(out_type)), out_type))


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``(key, ids, bytes)``: the bytes that each row's ids stand for.

    Ids meet the table of token bytes inside the tasks, since a vocabulary is
    small.  Null ids give null bytes, and no ids give no bytes.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    with open(rank_file, "rb") as lines:
        table = encoded.sparkSession.sparkContext.broadcast(lines.read())
    out_type = T.StructType([*encoded.select(key, "ids").schema, T.StructField("bytes", T.BinaryType())])
    schema = to_arrow_schema(out_type)

    def spelled(batch: pa.RecordBatch, tokens: pa.Array) -> pa.RecordBatch:
        ids = batch.column("ids")
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int64)),
                                              tokens.take(pc.list_flatten(ids)))
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
        joined = pc.if_else(ids.is_null(), pa.scalar(None, joined.type), joined)
        return pa.RecordBatch.from_arrays([batch.column(0), ids, joined.cast(pa.binary())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(table.value)
        for batch in batches:
            for rows in _slices(batch, pc.list_value_length(batch.column("ids")), SLICE_IDS):
                yield spelled(rows, tokens)

    return encoded.select(key, "ids").mapInArrow(run, out_type)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()),
            pa.array([hashlib.sha256(np.asarray(row.values, "<u4").tobytes()).hexdigest() for row in ids], pa.string()),
            pa.array([hashlib.sha256(b.as_buffer()).hexdigest() for b in batch.column("bytes")], pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        pa.default_memory_pool().release_unused()


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded bytes of every document.

    The rank file is ``byte_bpe_multi_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(read_table(spark, tables, "documents"), rank_file)
    return decode(encoded, rank_file).mapInArrow(
        _id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
