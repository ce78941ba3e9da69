"""Secrets in texts: long tokens with digits and assigned values, judged by a random forest.

Patterns find candidates: keys and passwords, but also serial numbers, digests and names.
Whatever is assigned to a name for a secret is one, of any length and characters.
A random forest trained on labelled findings tells them apart by length, by how often
letters, digits and case change, by the share that consists of dictionary words, by where
the text comes from and by the words around the candidate.

Defined results: null and empty texts have no candidates; repeated rows are judged alike; a
missing path or neighbour counts as empty.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.personal_data import located
from memberflow.llm.storage import stored

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
# A name for a secret and the sign that assigns a value to it, and that with the value.
NAMED = r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?)[\w-]{0,40}+["'`]?\]?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
ASSIGNED = NAMED + r"""(?:"(?:[^"\\\n]|\\.)++"|'(?:[^'\\\n]|\\.)++'|`[^`\n]++`|[^\s"'`]\S*+)"""
# Words that placeholders and names are made of.
DICTIONARY = ("access", "account", "api", "client", "config", "data", "default", "demo", "dummy", "example", "file",
              "image", "index", "key", "name", "null", "page", "password", "placeholder", "private", "public",
              "sample", "secret", "server", "session", "test", "token", "user", "value", "version", "your")
TRAINING_FINDINGS = 20_000
PATH_BUCKETS, WORD_BUCKETS = 16, 64


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """doc_id, start, end, token, path, before and after of each candidate."""
    texts = docs.select("doc_id", F.col(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    found = located(located(texts, "found", CANDIDATE, ""), "assigned", ASSIGNED, "")

    def value(x: Column) -> Column:
        name = F.regexp_extract(x["found"], f"^{NAMED}[\"'`]?", 0)
        quoted = name.rlike("[\"'`]$").cast("int")
        token = F.substring(x["found"], F.length(name) + 1, F.length(x["found"]) - F.length(name) - quoted)
        start = x["start"] + F.length(name)
        return F.struct(start.alias("start"), (start + F.length(token)).alias("end"), token.alias("found"))

    plain = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found")))
    both = F.array_distinct(F.concat(plain, F.transform("assigned", value)))
    rows = found.select("doc_id", "path", "text", F.explode(both).alias("x"))
    first = F.greatest(F.col("x.start") - 40, F.lit(0))
    return rows.select("doc_id", "x.start", "x.end", F.col("x.found").alias("token"), "path",
                       F.substring(F.col("text"), first + 1, F.col("x.start") - first).alias("before"),
                       F.substring(F.col("text"), F.col("x.end") + 1, F.lit(40)).alias("after"))


def _share(part: Column) -> Column:
    return F.length(part) / F.length("token")


def _bucket(value: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lower(F.coalesce(value, F.lit("")))), F.lit(size)).cast("double")


def features(found: DataFrame) -> DataFrame:
    """``found`` with the numeric features that the forest reads."""
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
    return found.withColumns({
        "f_length": F.length("token").cast("double"),
        "f_digits": _share(F.regexp_replace("token", "[^0-9]", "")),
        "f_capitals": _share(F.regexp_replace("token", "[^A-Z]", "")),
        "f_beyond_hex": _share(F.regexp_replace("token", "[0-9a-fA-F]", "")),
        "f_changes": (F.size(F.split("token", changes)) - 1) / F.length("token"),
        "f_dictionary": 1 - _share(F.regexp_replace(F.lower("token"), "|".join(DICTIONARY), "")),
        "f_path": _bucket(F.col("path"), PATH_BUCKETS),
        "f_before": _bucket(F.regexp_extract("before", r"([A-Za-z]+)[^A-Za-z]*$", 1), WORD_BUCKETS),
        "f_after": _bucket(F.regexp_extract("after", r"^[^A-Za-z]*([A-Za-z]+)", 1), WORD_BUCKETS),
        "f_quoted": F.col("before").rlike("[\"'`]$").cast("double"),
        "f_assigned": F.col("before").rlike(r"[=:]\s*[\"'`]?$").cast("double")})


FEATURES = ("f_length", "f_digits", "f_capitals", "f_beyond_hex", "f_changes", "f_dictionary", "f_path", "f_before",
            "f_after", "f_quoted", "f_assigned")


def train(findings: DataFrame, limit: int = TRAINING_FINDINGS) -> PipelineModel:
    """A forest trained on findings with a ``label`` (1: a secret); on ``limit`` of them at most."""
    sample = stored(features(findings.filter("label in (0, 1)").orderBy(F.xxhash64("token", "before")).limit(limit))
                    .select(*FEATURES, F.col("label").cast("double").alias("label")), "labelled-findings")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7)
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def judge(found: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, start, end, token_sha256, probability and is_secret of each candidate."""
    probability = vector_to_array("probability")[1]
    return model.transform(features(found)).select(
        "doc_id", "start", "end", F.sha2("token", 256).alias("token_sha256"), probability.alias("probability"),
        (probability >= threshold).alias("is_secret"))
