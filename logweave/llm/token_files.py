"""Token ids of a corpus in files of compressed byte planes, with an index of their chunks.

``<folder>/chunks`` is a Parquet table. Each row is a chunk: whole documents in ascending
order of doc_id, until they have CHUNK_IDS ids. A chunk's ids are cut into blocks of
BLOCK_IDS. The little-endian 32-bit ids of a block are transposed into four byte planes,
all lowest bytes first, and each plane is compressed with Zstandard, so that the high bytes,
which hardly change, take next to no room. Columns: shard and chunk (their order is that of the
documents), first (ids of the shard before the chunk), n_ids, doc_ids, lengths (ids of each document)
and planes (four for each block).

``<folder>/index`` has the position of every chunk in the whole corpus: shard, chunk, start, n_ids.

Defined cases: a null text counts as empty, so it only has the end id. Rows without doc_id come
first. Rows that repeat a doc_id are all kept, next to each other. An empty table gives files without
chunks. Other columns are ignored.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

CHUNK_IDS = 1 << 17
BLOCK_IDS = 1 << 14
ID_BYTES = 4
CHUNK_FIELDS = {"shard": pa.int32(), "chunk": pa.int32(), "first": pa.int64(), "n_ids": pa.int64(),
                "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
                "planes": pa.list_(pa.binary())}
CHUNK_TYPE = ("shard int, chunk int, first long, n_ids long, doc_ids array<long>, "
              "lengths array<long>, planes array<binary>")
# Text whose words are looked up together, and words of letters that the tokenizer gets in one text.
BYTES_AT_ONCE = 1 << 25
WORDS_AT_ONCE = 200
# Latin and Cyrillic letters, each with one lower-case letter, then ASCII punctuation. The apostrophe is
# left out, since it may begin a token of its own ('s); so is the dotted capital I, which becomes two characters.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ"
LETTERS_AND_MARKS = rf"^(?P<letters>[{LETTERS}]+)(?P<marks>[!-&(-/:-@\[-`{{-~]*)$"


class WordEncoder:
    """Packed ids of texts, for a byte-level tokenizer that ignores case, and whose tokens never reach over
    white space or from letters to punctuation.

    Every different word is encoded once, without its case and the punctuation at its end. Words of plain
    letters need no cleaning or splitting, which takes longer than finding their tokens, so they go to the
    tokenizer's model without it. Texts are only cut at spaces and line feeds; the tokenizer sees to all
    other white space itself.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.of_letters = Tokenizer(self.tokenizer.model)
        self.of_letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Packed ids of each text, worked out for a bounded number of bytes at a time."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts), dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            # Spark may send strings with 64-bit offsets, which so few bytes don't need.
            yield from self._encode_together(texts[start:end].cast(pa.string()))

    def _encode_together(self, texts: pa.StringArray) -> Iterator[bytes]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.values.dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        # The ids of all words lie next to each other, so those of a text are one range of bytes.
        _, ends_of_words, joined = ids.buffers()
        ends = np.frombuffer(ends_of_words, np.int32)[np.asarray(split.offsets)].tolist()
        return (joined[start:end].to_pybytes() for start, end in zip(ends, ends[1:]))

    def _ids_of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        parts = pc.extract_regex(words, LETTERS_AND_MARKS)
        letters = pc.utf8_lower(pc.struct_field(parts, "letters")).dictionary_encode()
        marks = pc.struct_field(parts, "marks").dictionary_encode()
        ids = pc.binary_join_element_wise(
            self._ids_of_letters(letters.dictionary).take(letters.indices),
            self._ids_of_any(marks.dictionary).take(marks.indices), b"")
        others = parts.is_null()
        return pc.replace_with_mask(ids, others, self._ids_of_any(words.filter(others)))

    def _ids_of_any(self, words: pa.StringArray) -> pa.BinaryArray:
        found = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([array("I", x.ids).tobytes() for x in found], pa.binary())

    def _ids_of_letters(self, words: pa.StringArray) -> pa.BinaryArray:
        starts = range(0, len(words), WORDS_AT_ONCE)
        texts = pc.binary_join(pa.ListArray.from_arrays([*starts, len(words)], words), " ")
        ids, n_ids = array("I"), np.zeros(len(words) + 1, np.int32)
        for start, text in zip(starts, texts.to_pylist()):
            found = self.of_letters.encode(text, add_special_tokens=False)
            ids.extend(found.ids)
            counts = np.bincount(found.word_ids)
            n_ids[start + 1:start + 1 + len(counts)] = counts
        ends = np.cumsum(n_ids * ID_BYTES, dtype=np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(words),
                                           [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of packed ids, four for each block."""
    pack = zstandard.ZstdCompressor().compress
    size = BLOCK_IDS * ID_BYTES
    blocks = (np.frombuffer(ids[i:i + size], np.uint8) for i in range(0, len(ids), size))
    return [pack(plane.tobytes()) for b in blocks for plane in b.reshape(-1, ID_BYTES).T]


def from_planes(planes: list[bytes]) -> bytes:
    """The packed ids that :func:`to_planes` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    return b"".join(np.stack(rows[i:i + ID_BYTES], axis=1).tobytes()
                    for i in range(0, len(rows), ID_BYTES))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> None:
    """Encode every whole text, add ``end_id``, and write the ids of all documents to ``folder``."""
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(definition.value)
        shard = TaskContext.get().partitionId()
        chunk = first = held = 0
        doc_ids, parts = [], []

        def row() -> pa.RecordBatch:
            values = [shard, chunk, first, held, doc_ids, [len(p) // ID_BYTES for p in parts],
                      to_planes(b"".join(parts))]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, CHUNK_FIELDS.values())],
                list(CHUNK_FIELDS))

        for batch in batches:
            texts = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // ID_BYTES
                if held >= CHUNK_IDS:
                    yield row()
                    chunk, first, held, doc_ids, parts = chunk + 1, first + held, 0, [], []
        if parts:
            yield row()

    # The hash puts rows that repeat a doc_id in a fixed order, over several tasks if they are many.
    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(packed, CHUNK_TYPE).write.parquet(f"{folder}/chunks"))

    chunks = spark.read.parquet(f"{folder}/chunks").select("shard", "chunk", "first", "n_ids")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    # One row for each shard: as many as the writing job had tasks.
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    (chunks.join(shards.select("shard", before.alias("before")), "shard")
     .select("shard", "chunk", (F.col("before") + F.col("first")).alias("start"), "n_ids")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (packed) of every document."""
    shards = spark.read.parquet(f"{folder}/index").filter("chunk = 0").select(
        "shard", F.col("start").alias("before"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                lengths, ids = np.array(row["lengths"]), from_planes(row["planes"])
                ends = np.cumsum(lengths)
                found = [ids[ID_BYTES * (e - n):ID_BYTES * e]
                         for n, e in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths),
                     pa.array(lengths), pa.array(found, pa.binary())],
                    ["shard", "doc_id", "start", "n_tokens", "ids"])

    documents = spark.read.parquet(f"{folder}/chunks").drop("chunk", "n_ids").mapInArrow(
        unpacked, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
