"""SentencePiece encoding and decoding by the best-scoring pieces of a model's vocabulary.

A text is cut into marked words: a word with the spaces before it. No piece goes
past such a word, so the best segmentation of the text is that of its words. The
distinct words of a batch are taken in sorted order, which walks their trie depth
first: the forward scores (best score of each prefix) stay for as many characters
as the next word shares, and only the rest is computed.

Any model with byte pieces works. A unigram model gives the library's own encoding; with
a merge (BPE) model the merge ranks serve as scores, which may cut a word differently
from replaying the merges.

Decoding gives back the exact text. A character without a piece becomes its UTF-8
bytes, and so does a literal U+2581, the model's own mark for a space.

Defined cases: null stays null, the empty text has no pieces. Words of any length
work; their cost grows with their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MARKED_WORD = re.compile(r" *[^ ]+| +$")
# The same for models without a piece that holds a line break, which then stands alone.
MARKED_WORD_OF_LINE = re.compile(r"\n| *[^ \n]+| +")
# Encoded words that a task remembers between batches.
REMEMBERED_WORDS = 300_000
# Characters of text whose words are held at once; a longer text is taken alone.
CHARS_AT_ONCE = 1 << 20


class PieceModel:
    """Pieces, scores and byte pieces of a model; encodes and decodes texts."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(size)]
        special = [source.is_control(i) or source.is_unknown(i) for i in range(size)]
        is_byte = [source.is_byte(i) for i in range(size)]
        if sum(is_byte) != 256:
            raise ValueError("the model has no byte pieces, so it can't give back every text")
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {p.replace(MARK, " "): (source.get_score(i), i)
                       for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        self.content = [b"" if special[i] else bytes([int(p[3:5], 16)]) if is_byte[i]
                        else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        # Trie of the reversed pieces; a node is [score, id or -1, children].
        self.endings = [0.0, -1, {}]
        for piece, (score, i) in self.pieces.items():
            node = self.endings
            for character in reversed(piece):
                node = node[2].setdefault(character, [0.0, -1, {}])
            node[:2] = score, i
        self.marked_word = (MARKED_WORD if any("\n" in p for p in self.pieces)
                            else MARKED_WORD_OF_LINE)
        # A character without a piece costs more than any piece.
        self.missing = min(s for s, _ in self.pieces.values()) - 10
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Piece ids (as packed int32) of distinct words, sharing the work on common prefixes."""
        found = {}
        endings = self.endings[2]
        scores, steps, last = [0.0], [(0, -1)], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], steps[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, step = scores[end - 1] + self.missing, (end - 1, -1)
                start, children = end, endings
                while start:
                    start -= 1
                    node = children.get(word[start])
                    if node is None:
                        break
                    score, piece_id, children = node
                    if piece_id >= 0 and scores[start] + score > best:
                        best, step = scores[start] + score, (start, piece_id)
                scores.append(best)
                steps.append(step)
            ids, end = [], len(word)
            while end:
                start, piece_id = steps[end]
                if piece_id < 0:
                    ids += [self.byte_ids[b] for b in reversed(word[start:end].encode())]
                else:
                    ids.append(piece_id)
                end = start
            found[word] = np.array(ids[::-1], np.int32).tobytes()
            last = word
        return found

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Packed piece ids of each text."""
        found, start, chars = [], 0, 0
        for end, text in enumerate(texts):
            if chars and chars + len(text or "") > CHARS_AT_ONCE:
                found += self._encode_together(texts[start:end])
                start, chars = end, 0
            chars += len(text or "")
        return found + self._encode_together(texts[start:])

    def _encode_together(self, texts: list[str | None]) -> list[bytes | None]:
        marked = [self.marked_word.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        table = self.known
        table.update(self.encode_words({w for words in marked for w in words} - table.keys()))
        return [None if t is None else b"".join([table[w] for w in words])
                for t, words in zip(texts, marked)]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        content = self.content
        return b"".join([content[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _model(content: bytes) -> PieceModel:
    """One model for each task process, with the words it remembers."""
    return PieceModel(content)


def _id_lists(ids: list[bytes | None]) -> pa.ListArray:
    """Packed ids as an Arrow array of lists."""
    ends = np.cumsum([0, *(len(x) // 4 if x else 0 for x in ids)], dtype=np.int32)
    values = pa.array(np.frombuffer(b"".join(x for x in ids if x), np.int32))
    missing = np.array([x is None for x in ids] + [False])
    return pa.ListArray.from_arrays(pa.array(ends, mask=missing), values)


def _shared_model(docs: DataFrame, model_path: str) -> Broadcast:
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_pieces(docs: DataFrame, model_path: str, to: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each text in the array column ``to``."""
    model = _shared_model(docs, model_path)

    @F.arrow_udf("array<int>")
    def encoded(text: pa.Array) -> pa.Array:
        return _id_lists(_model(model.value).encode(text.to_pylist()))

    # Declared so that a later use of the ids doesn't encode the texts again.
    return docs.withColumn(to, encoded.asNondeterministic()("text"))


def with_decoded_text(docs: DataFrame, model_path: str, pieces: str = "pieces",
                      to: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``pieces`` stand for in the column ``to``."""
    model = _shared_model(docs, model_path)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        decode = _model(model.value).decode
        # Row by row: the ids of a whole batch as Python numbers would fill the memory.
        return pa.array([decode(x.values.to_numpy().tolist()) if x.is_valid else None
                         for x in ids], pa.string())

    return docs.withColumn(to, decoded(pieces))


def with_checked_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``checked``: the piece ids of each text (``pieces``) and whether decoding
    them gives back the exact text (``round_trip``).

    The ids are decoded where they were made, so the decoded texts never leave the task.
    """
    model = _shared_model(docs, model_path)

    @F.arrow_udf("struct<pieces:array<int>,round_trip:boolean>")
    def checked(text: pa.Array) -> pa.Array:
        own, texts = _model(model.value), text.to_pylist()
        ids = own.encode(texts)
        same = [t is None or own.decode(np.frombuffer(x, np.int32).tolist()) == t
                for t, x in zip(texts, ids)]
        return pa.StructArray.from_arrays([_id_lists(ids), pa.array(same, pa.bool_())],
                                          ["pieces", "round_trip"])

    return docs.withColumn("checked", checked.asNondeterministic()("text"))
