"""Language identification: first the family of languages, then the language within it.

Texts are counts of hashed byte trigrams of their letters. Linear support vector
machines, one for each pair of families, vote for the family; then machines for each
pair of its languages, which see only texts of that family in training, tell closely
related languages apart. All counts of a whole text decide; only training uses a
sample, of about ``sample_docs`` labelled documents.

Defined cases: a null text or one without a letter is ``und`` with score 0. Rows with
a null language are not learned from. With a single language in the training rows that
language is always predicted; with none, ``und``. Extra columns pass through.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrays import struct_lists

UNDETERMINED = "und"
# Families of languages by ISO 639-1 code; a language that isn't listed is its own family.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

BUCKETS = 4096
SAMPLE_DOCS = 1500
# Bytes counted at once in a long text.
BYTES_AT_ONCE = 1 << 20
# ASCII letters in lower case and all bytes of other characters; the rest becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
GUESS_TYPE = "array<struct<lang:string,score:double>>"
GUESS_FIELDS = {"lang": pa.string(), "score": pa.float64()}


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed trigrams of a whole text."""
    data = np.frombuffer(b" " + (text or "").encode().translate(LETTERS) + b" ", np.uint8)
    total = np.zeros(BUCKETS)
    for i in range(0, max(1, len(data) - 2), BYTES_AT_ONCE):
        part = data[i:i + BYTES_AT_ONCE + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        code = code[code != 0x202020]
        total += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return total


def _scaled(counts: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts, dtype=np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def train_svm(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge) for y in {-1, 1}."""
    x, y = np.hstack([x, np.ones((len(x), 1), x.dtype)]), y.astype(x.dtype)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    share = share.astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * (share * slack * y) @ x)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


class PairwiseVote:
    """One machine for each pair of classes; the class with most votes wins."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        self.classes, labels = sorted(set(labels)), np.array(labels)
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            weights.append(train_svm(x[own], np.where(labels[own] == self.classes[a], 1, -1)))
        self.weights = np.array(weights)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The winner and its least certain comparison, from 0 to 1."""
        if not self.pairs:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-4 * (self.weights[:, :-1] @ x + self.weights[:, -1])))
        votes = np.zeros(len(self.classes))
        least = np.ones(len(self.classes))
        for (a, b), s in zip(self.pairs, sure):
            votes[a] += (s > 0.5) + s / 1000
            votes[b] += (s <= 0.5) + (1 - s) / 1000
            least[a], least[b] = min(least[a], s), min(least[b], 1 - s)
        best = int(votes.argmax())
        return self.classes[best], float(least[best])


class LanguageModel:
    """The family vote and one vote for the languages of each family."""

    def __init__(self, counts: np.ndarray, langs: list[str]):
        x = _scaled(counts)
        families = [FAMILY_OF.get(lang, lang) for lang in langs]
        self.family = PairwiseVote(x, families) if langs else None
        self.within = {}
        for family in set(families):
            own = [i for i, f in enumerate(families) if f == family]
            self.within[family] = PairwiseVote(x[own], [langs[i] for i in own])

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.family or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = _scaled(trigram_counts(text))
        family, sure = self.family.predict(x)
        lang, surely = self.within[family].predict(x)
        return lang, sure * surely


def sample_by_label(rows: DataFrame, label: str, size: int, seed: int = 42) -> DataFrame:
    """About ``size`` rows, as evenly spread over the values of ``label`` as they allow."""
    counts = dict(rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect())
    each = size / max(1, len(counts))
    return rows.sampleBy(label, {v: min(1.0, each / n) for v, n in counts.items()}, seed)


def train_language_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from a sample of ``docs`` (text, lang): each whole text, and its longest line alone,
    so that short texts are known too."""
    rows = sample_by_label(docs.select("text", "lang").filter("text IS NOT NULL"), "lang",
                           sample_docs)

    @F.arrow_udf("array<array<int>>")
    def counts(text: pa.Array) -> pa.Array:
        texts = text.to_pylist()
        return pa.array([[trigram_counts(part).astype(np.int32)
                          for part in (t, max(t.split("\n"), key=len))] for t in texts],
                        pa.list_(pa.list_(pa.int32())))

    found = rows.select("lang", counts("text").alias("counts")).toArrow()
    flat = found["counts"].combine_chunks().flatten().flatten().to_numpy()
    langs = [lang for lang in found["lang"].to_pylist() for _ in range(2)]
    return LanguageModel(flat.reshape(-1, BUCKETS), langs)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``; columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(GUESS_TYPE)
    def guess(text: pa.Array) -> pa.Array:
        return struct_lists(([shared.value.predict(t)] for t in text.to_pylist()), GUESS_FIELDS)

    return docs.select("*", F.inline(guess("text")).alias("lang_pred", "score"))
