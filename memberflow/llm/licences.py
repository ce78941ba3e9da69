"""Finding texts that are a known licence, whatever their layout and spelling.

Texts and licences are brought to one canonical form: lower case, no copyright lines, one
spelling of words with variants, no punctuation, single blanks. The digest of the whole
canonical text is the key of a hash join. A licence inside a longer text is not reported.

Defined results: null, empty and blank texts have no digest and no licence; repeated rows
are judged alike; of licences with equal canonical texts the first by name is reported.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as equal: variant, canonical form.
SPELLINGS = (
    ("acknowledgment", "acknowledgement"), ("analogue", "analog"), ("authorisation", "authorization"),
    ("cancelled", "canceled"), ("catalogue", "catalog"), ("copyright owner", "copyright holder"),
    ("favour", "favor"), ("fulfill", "fulfil"), ("initialise", "initialize"), ("judgement", "judgment"),
    ("labelling", "labeling"), ("licence", "license"), ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"), ("organisation", "organization"), ("per cent", "percent"),
    ("programme", "program"), ("recognise", "recognize"), ("sub license", "sublicense"),
    ("whilst", "while"), ("wilful", "willful"),
)

# Words that follow "copyright" within licence texts; any other word there is an owner's name.
AFTER_COPYRIGHT = (
    "also", "and", "are", "disclaimer", "doctrines", "holder", "holders", "if", "interest", "law", "licence",
    "license", "line", "notice", "notices", "of", "on", "or", "owner", "owners", "ownership", "permission",
    "resulting", "statement", "the", "treaty",
)
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b[^\n]*(?:\d{4}|\(c\)|©|<year>)[^\n]*"
    rf"|copyright[ \t]+(?!(?:{'|'.join(AFTER_COPYRIGHT)})\b)\p{{L}}[^\n]*"
    r"|(?:\(c\)|©)[^\n]*|all rights reserved[^\n]*)$"
)


def canonical(text: Column) -> Column:
    """The canonical form of a licence text."""
    out = F.lower(text)
    noted = F.contains(out, F.lit("copyright")) | F.contains(out, F.lit("(c)")) | F.contains(
        out, F.lit("©")) | F.contains(out, F.lit("all rights reserved"))
    out = F.when(noted, F.regexp_replace(out, COPYRIGHT_LINE, " ")).otherwise(out)
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for variant, form in SPELLINGS:
        out = F.replace(out, F.lit(variant), F.lit(form))
    return out


def known_licences(spark: SparkSession, more: DataFrame | None = None) -> DataFrame:
    """name and text of the licences that come with the library, and of those in ``more``."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    known = spark.createDataFrame([(f.stem, f.read_text(encoding="utf-8")) for f in files], "name string, text string")
    return known if more is None else known.union(more.select("name", "text"))


def licence_matches(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """doc_id, digest of the canonical text, and the licence that the whole text is (or null)."""
    def digest(text: str) -> Column:
        form = canonical(F.col(text))
        return F.when(form != "", F.sha2(form, 256))

    known = (licences.select(digest("text").alias("digest"), "name").filter("digest is not null")
             .groupBy("digest").agg(F.min("name").alias("licence")))
    return docs.select("doc_id", digest("text").alias("digest")).join(known, "digest", "left").select(
        "doc_id", "digest", "licence")
