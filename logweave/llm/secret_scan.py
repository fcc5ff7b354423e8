"""Find secrets in texts: long tokens that a random forest tells from harmless ones.

Every run of 16 or more key characters is a candidate. The forest judges its length,
how often it changes between letters, digits and cases, how much of it common words
cover, the path of the document and the words next to it. It is trained from labelled
findings, so the false positives of one's own corpus are what it learns to remove.
Everything is DataFrame expressions and Spark's own forest.

Defined cases: null and empty texts have no candidates. Null paths and words count as
empty. Repeated rows give repeated findings; an empty table gives none. Without a labelled
finding there is no model, and nothing is found; if all labels are equal, so are all verdicts.
Secrets are never stored: training keeps only what the forest sees of a finding.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import stored, temporary_tables

CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
# Characters of text kept on each side of a candidate.
NEIGHBOURHOOD = 40

# Words that announce a secret, and words that announce other long tokens.
SECRET_WORDS = r"(?i)token|secret|passw|api.?key|private|credential|bearer|auth"
HARMLESS_WORDS = r"(?i)commit|sha\d*|md5|checksum|digest|uuid|etag|revision|example"
TEST_PATHS = r"(?i)test|example|sample|fixture|mock|docs?/"
COMMON_WORDS = ["the", "and", "for", "with", "that", "this", "from", "not", "you", "are", "tion",
                "ing", "ment", "der", "die", "und", "ein", "ich", "ung", "keit", "heit", "lich",
                "les", "des", "que", "pour", "par", "una", "los", "las", "con", "ado"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, path, start (code points), before, value, after."""
    split = docs.select("doc_id", F.col(path).alias("path"),
                        F.split("text", CANDIDATE, -1).alias("gaps"),
                        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    split = split.filter(F.size("found") > 0)
    lengths = F.zip_with(F.slice("gaps", 1, F.size("found")), "found",
                         lambda gap, value: F.struct(F.length(gap).alias("gap"),
                                                     F.length(value).alias("value")))
    # Start of each candidate, as running sums of the gaps and values before it.
    starts = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda a, n: F.struct((a["at"] + n["gap"] + n["value"]).alias("at"),
                              F.array_append(a["starts"], a["at"] + n["gap"]).alias("starts")),
        lambda a: a["starts"])
    rows = F.transform("found", lambda value, i: F.struct(
        F.get("starts", i).alias("start"),
        F.right(F.get("gaps", i), F.lit(NEIGHBOURHOOD)).alias("before"), value.alias("value"),
        F.left(F.get("gaps", i + 1), F.lit(NEIGHBOURHOOD)).alias("after")))
    return split.withColumn("starts", starts).select("doc_id", "path", F.inline(rows))


def _share(count: Column) -> Column:
    return count / F.greatest(F.lit(1), F.length("value"))


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` with the feature vector that the forest sees."""
    for text in ("path", "before", "value", "after"):
        findings = findings.withColumn(text, F.coalesce(text, F.lit("")))

    def count(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern))

    covered = F.length("value") - F.length(F.regexp_replace(
        F.lower("value"), "|".join(COMMON_WORDS), ""))
    beside = F.concat_ws(" ", "before", "after")
    features = {
        "f_length": F.length("value"),
        "f_digits": _share(count("[0-9]")),
        "f_letter_to_digit": _share(count("[A-Za-z](?=[0-9])")),
        "f_digit_to_letter": _share(count("[0-9](?=[A-Za-z])")),
        "f_case_changes": _share(count("[a-z](?=[A-Z])") + count("[A-Z](?=[a-z])")),
        "f_marks": _share(count("[+/_=-]")),
        "f_distinct": _share(F.size(F.array_distinct(F.split("value", "")))),
        "f_hexadecimal": F.col("value").rlike("^[0-9A-Fa-f]+$").cast("int"),
        "f_covered": _share(covered),
        "f_test_path": F.col("path").rlike(TEST_PATHS).cast("int"),
        "f_secret_word": beside.rlike(SECRET_WORDS).cast("int"),
        "f_harmless_word": beside.rlike(HARMLESS_WORDS).cast("int"),
        "f_assigned": F.col("before").rlike(r"[=:]\s*[\"'`]?$").cast("int"),
        "f_quoted": F.col("after").rlike("^[\"'`]").cast("int"),
    }
    wide = findings.select("*", *[c.cast("double").alias(n) for n, c in features.items()])
    return (VectorAssembler(inputCols=list(features), outputCol="features").transform(wide)
            .drop(*features))


def train_secret_model(findings: DataFrame, trees: int = 30,
                       depth: int = 6) -> RandomForestClassificationModel | None:
    """Fit the forest to labelled findings: path, before, value, after and label (1: a secret)."""
    with temporary_tables(findings.sparkSession):
        rows = stored(with_features(findings.filter("label IS NOT NULL")).select(
            "features", F.col("label").cast("double")), "finding-features")
        if rows.isEmpty():
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=42).fit(rows)


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel | None,
                 path: str = "source") -> DataFrame:
    """Every candidate with its probability of being a secret and the verdict.

    Returns doc_id, start, end (exclusive), value_sha256 (never the secret itself),
    probability and is_secret.
    """
    seen = with_features(candidates(docs, path))
    if model is None:
        judged = seen.filter("false").withColumns({
            "probability": F.lit(0.0), "prediction": F.lit(0.0)})
    else:
        # A model that only knows harmless findings has no probability of a secret.
        judged = model.transform(seen).withColumn("probability", F.coalesce(
            F.get(vector_to_array("probability"), 1), F.lit(0.0)))
    return judged.select(
        "doc_id", "start", (F.col("start") + F.length("value")).alias("end"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        (F.col("prediction") == 1).alias("is_secret"))
