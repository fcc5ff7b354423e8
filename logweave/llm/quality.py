"""Quality rules: base counts of a text and its divergence from language references.

Every language that ``lang`` names has a reference profile, made from its own documents:
mean shares of character classes, and of its most frequent words (with one bucket for all
other words). Texts are compared by Jensen-Shannon distance. For the classes, the nearest
profile decides. For the words it is the profile of the text's language; since a label can
be wrong, a text too far from that may also be near another one. Everything is DataFrame
expressions; the only data that reaches the driver is one profile per language.

Defined cases: a null or empty text has no words, so the base rules reject it.
A text under the minimum lengths is not judged by the distances. Without a language, or
with one of which no document passes the base rules, a text has no word distance: it may
be sound in a language that no profile covers. Extra columns are ignored, repeated rows
give repeated results, an empty table gives none.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

# White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"

# Character classes of the histogram; "other" holds the rest, symbols for instance.
CHARACTER_CLASSES = ["lower", "upper", "digit", "space", "sentence", "other"]


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; distances lie between 0 (equal) and 1 (nothing in common)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.32
    min_chars_for_classes: int = 200
    min_words_for_words: int = 100
    n_common_words: int = 20


@dataclass(frozen=True)
class LanguageReference:
    """Mean shares of a language's texts; ``word_share`` ends with that of all other words."""

    lang: str
    words: list[str]
    class_share: list[float]
    word_share: list[float]

    def distance_without_words(self) -> float:
        """Word distance of a text that holds none of the common words."""
        rest = self.word_share[-1]
        terms = 1 - rest + log2(2 / (1 + rest)) + (rest and rest * log2(2 * rest / (1 + rest)))
        return sqrt(max(0.0, terms / 2))


def _repeat_words(windows: Column) -> Column:
    """Words covered by repeated windows, from the windows' start positions in order."""
    return F.aggregate(
        F.transform(windows, lambda p, i: F.least(F.lit(3), F.coalesce(
            F.get(windows, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)


def _only(text: str, characters: str) -> Column:
    """How many of ``characters`` (the inside of a character class) a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _plain_words(text: str) -> Column:
    """The words of a text in lower case, letters only."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def common_words(docs: DataFrame, rules: QualityRules = QualityRules()) -> dict[str, list[str]]:
    """The most frequent words of each language, counted over all its documents."""
    counts = (docs.filter("lang IS NOT NULL")
              .select("lang", F.explode(_plain_words("text")).alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    rows = (counts.withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= rules.n_common_words).collect())
    found = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        found.setdefault(r["lang"], []).append(r["word"])
    return found


def text_counts(docs: DataFrame, words: dict[str, list[str]], carried: list[str]) -> DataFrame:
    """One row per document: base counts, character-class counts and counts of common ``words``.

    The struct ``document`` holds the columns ``carried``, so their names can't clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    vocabulary = sorted({w for common in words.values() for w in common})
    rows = docs.select(F.struct(*carried).alias("document"), "lang", text.alias("text"))
    rows = rows.select(
        "document", "lang", "text",
        F.array_remove(F.split("text", SPACE), "").alias("words"),
        _plain_words("text").alias("plain"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        .alias("lines"),
    )
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    rows = rows.select(
        "document", "lang", "text",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"),
        F.size("plain").cast("long").alias("n_plain"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.array_join("plain", "")).cast("long").alias("letters"),
        F.sort_array(F.filter("plain", lambda w: w.isin(vocabulary))).alias("common"),
    )
    # Only texts with a repeated window need their positions: sorted by window, then position,
    # equal windows are neighbours.
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("p")))))
    starts = F.when(F.size("common") > 0, F.filter(
        F.sequence(F.lit(0), F.size("common") - 1),
        lambda i: (i == 0) | (F.get("common", i) != F.get("common", i - 1))))
    rows = rows.select(
        "document", "lang", "text", "n_words", "n_dup_lines", "n_plain", "word_chars", "letters",
        "common", ordered.alias("ordered"),
        F.coalesce(starts, F.array().cast("array<int>")).alias("starts"),
    )
    rows = rows.withColumn("same", F.zip_with(
        "ordered", F.slice("ordered", 2, F.greatest(F.lit(0), F.size("ordered"))),
        lambda a, b: a["h"] == b["h"]))
    repeated = F.sort_array(F.array_compact(F.transform("ordered", lambda w, i: F.when(
        F.get("same", i) | F.when(i > 0, F.get("same", i - 1)), w["p"]))))
    rows = rows.withColumn("repeated", F.coalesce(repeated, F.array().cast("array<int>")))
    return rows.select(
        "document", "lang", "n_words", "n_dup_lines", "n_plain", "word_chars", "letters",
        _only("text", r"#*$%&|<>").alias("n_symbols"),
        _only("text", "A-Z").alias("upper"),
        _only("text", "0-9").alias("digit"),
        _only("text", r".,;:!?'\"()\-").alias("sentence"),
        _repeat_words(F.col("repeated")).alias("n_repeat_words"),
        F.length("text").cast("long").alias("n_chars"),
        F.map_from_entries(F.transform("starts", lambda s, j: F.struct(
            F.get("common", s),
            F.coalesce(F.get("starts", j + 1), F.size("common")) - s))).alias("common"),
    )


def _with_class_share(counts: DataFrame) -> DataFrame:
    known = [F.col("letters") - F.col("upper"), F.col("upper"), F.col("digit"),
             F.col("n_chars") - F.col("word_chars"), F.col("sentence")]
    other = F.greatest(F.lit(0), F.col("n_chars") - sum(known[1:], known[0]))
    shares = F.array(*[n / F.col("n_chars") for n in [*known, other]])
    return counts.withColumn("class_share", F.when(F.col("n_chars") > 0, shares))


def _word_share(words: Column) -> Column:
    """The share of each of ``words`` in a text."""
    return F.when(F.col("n_plain") > 0, F.transform(words, lambda w: (
        F.coalesce(F.try_element_at("common", w), F.lit(0)) / F.col("n_plain"))))


def _with_rest(share: Column) -> Column:
    """The shares with one more bucket for what they leave of 1."""
    total = F.aggregate(share, F.lit(0.0), lambda a, x: a + x)
    return F.concat(share, F.array(F.greatest(F.lit(0.0), 1 - total)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms that each sum to 1."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def _literals(values: list) -> Column:
    return F.array(*map(F.lit, values))


def language_references(shares: DataFrame, words: dict[str, list[str]]) -> list[LanguageReference]:
    """Mean shares of each language over its documents that pass the base rules."""
    if not words:
        return []
    lists = F.create_map(*[c for lang, own in words.items() for c in (F.lit(lang), _literals(own))])
    n_classes, n_words = len(CHARACTER_CLASSES), max(map(len, words.values()))
    means = [F.avg(F.get("class_share", F.lit(i))).alias(f"c{i}") for i in range(n_classes)]
    means += [F.avg(F.get("own_share", F.lit(i))).alias(f"w{i}") for i in range(n_words)]
    rows = (shares.filter(~F.col("base_failed") & F.col("lang").isin(list(words)))
            .withColumn("own_share", _word_share(F.try_element_at(lists, F.col("lang"))))
            .groupBy("lang").agg(*means).collect())
    found = []
    for r in rows:
        own = words[r["lang"]]
        share = [r[f"w{i}"] for i in range(len(own))]
        if None not in share:
            found.append(LanguageReference(r["lang"], own, [r[f"c{i}"] for i in range(n_classes)],
                                           [*share, max(0.0, 1 - sum(share))]))
    return found


def _word_distance(references: list[LanguageReference], limit: float) -> Column:
    """Distance to the reference of the text's language or, beyond ``limit``, to the nearest.

    Where even a text without any common word lies within the limit, being near says
    nothing, so such a reference only serves texts of its own language.
    """
    def listed(some: list[LanguageReference]) -> Column:
        return F.array(*[F.struct(F.lit(r.lang).alias("lang"), _literals(r.words).alias("words"),
                                  _literals(r.word_share).alias("share")) for r in some])

    def distance(r: Column) -> Column:
        return js_distance(_with_rest(_word_share(r["words"])), r["share"])

    if not references:
        return F.lit(None).cast("double")
    own = F.get(F.transform(F.filter(listed(references), lambda r: r["lang"] == F.col("lang")),
                            distance), F.lit(0))
    telling = [r for r in references if r.distance_without_words() > limit]
    if not telling:
        return own
    return F.when(own <= limit, own).when(own > limit, F.least(own, F.array_min(
        F.transform(listed(telling), distance))))


def _judged(docs: DataFrame, rules: QualityRules, carried: list[str]) -> DataFrame:
    """Counts, distances and verdict beside the struct ``document`` of the columns ``carried``.

    The counts are stored because they serve both the references and the verdicts.
    """
    words = common_words(docs, rules)
    counts = text_counts(docs, words, carried).withColumn("base_failed", (
        F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    shares = _with_class_share(stored(counts, "text-counts"))
    references = language_references(shares, words)
    by_class = F.array_min(F.array(*[
        js_distance(F.col("class_share"), _literals(r.class_share)) for r in references
    ])) if references else F.lit(None).cast("double")
    judged = shares.select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed",
        F.when(F.col("n_chars") >= rules.min_chars_for_classes, by_class)
        .alias("class_distance"),
        F.when(F.col("n_plain") >= rules.min_words_for_words,
               _word_distance(references, rules.max_word_distance)).alias("word_distance"))
    far = (F.coalesce(F.col("class_distance") > rules.max_class_distance, F.lit(False))
           | F.coalesce(F.col("word_distance") > rules.max_word_distance, F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts, distances and verdict per document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, word_distance (null where a text is too short
    to judge or no reference applies) and kept.
    """
    judged = _judged(docs, rules, ["doc_id"])
    return judged.select("document.doc_id", *judged.columns[1:])


def keep_sound(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, each judged by its own text whatever its doc_id."""
    return _judged(docs, rules, docs.columns).filter("kept").select("document.*")
