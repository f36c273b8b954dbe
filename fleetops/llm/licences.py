"""Find licences by looking up digests of whole, normalised texts.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the name of the copyright holder.  After those are evened out, equal texts have
equal digests, and a hash join with the known digests names the licence.  What
is looked up is the document as a whole, its runs of paragraphs and each line.  Everything is a Spark
expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import table
from fleetops.llm.licence_digests import FULL_TEXTS
from fleetops.llm.licence_texts import LICENCES

#: Spellings that count as equal, as patterns over normalised text.
EQUIVALENT = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
              ("non infringement", "noninfringement"), ("merchantibility", "merchantability"),
              ("favour", "favor"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
              ("copyright owner", "copyright holder"), (r"\b(?:v|version )(?=[0-9])", ""), ("https", "http"),
              (r"^(?:th(?:is|e) (?:\w+ ){1,3}is )?(?:made )?(?:licensed|released|distributed|published|provided|available|offered)"
               r" under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?", "licensed under ")]

#: Common words of licences.  Where every known text has one, texts without are passed by.
HINT = r"(?i)licen[cs]e|permission|redistribution|(?:released|distributed|published|provided|available|offered)\s+under"


def normalised(text: Column) -> Column:
    """``text`` in lower case without copyright lines, punctuation or line breaks."""
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©)[^\n]*$", " ")
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$", " ")
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for pattern, usual in EQUIVALENT:
        text = F.regexp_replace(text, pattern, usual)
    return text


def digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] = LICENCES) -> DataFrame:
    """``digest`` and ``license`` of each known text and of the long licences."""
    full = spark.createDataFrame([(x[3], x[0]) for x in FULL_TEXTS], "digest string, license string")
    return (spark.createDataFrame(texts, "license string, known string")
            .select(digest(F.col("known")).alias("digest"), "license").union(full).distinct())


def _full_texts(text: Column) -> Column:
    """Passages that begin like a long licence, each as long as that licence.

    They are cut from the normalised text, so its paragraphs do not matter.
    """
    sizes = sorted({(opening, length) for _, opening, length, _ in FULL_TEXTS})
    cut = lambda x: F.flatten(F.array(*[F.regexp_extract_all(
        x, F.lit(f"(?=({opening}.{{{length - len(opening)}}}))"), F.lit(1)) for opening, length in sizes]))
    return F.when(F.length(text) >= min(length for _, length in sizes),
                  F.flatten(F.transform(F.array(normalised(text)), cut))).otherwise(F.array().cast("array<string>"))


def find_licences(documents: DataFrame, texts: list[tuple[str, str]] = LICENCES) -> DataFrame:
    """``doc_id``, ``licenses`` and ``is_license`` of every document.

    ``licenses`` are the identifiers found, sorted; ``is_license`` says that the
    document is nothing but a licence.  ``texts`` are identifiers with the texts
    that stand for them; long licences are always known.  Null and empty texts
    have no licence; rows with the same id and text get the same result; other
    columns are ignored.
    """
    known = F.broadcast(known_digests(documents.sparkSession, texts))
    hint = HINT if all(re.search(HINT, text) for _, text in texts) else ""
    # Paragraphs of the longest known text, with one for the copyright line.
    longest = 1 + max(text.count("\n\n") + 1 for _, text in texts)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    hinted = keyed.where(F.col("text").rlike(hint))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(hint))
    blank = r"\n[^\S\n]*\n"
    paragraphs = F.split("text", blank)
    # A licence may stand anywhere: try runs of paragraphs as long as known texts are.
    runs = F.flatten(F.transform(paragraphs, lambda x, i: F.when(x.rlike(hint), F.transform(
        F.sequence(F.lit(1), F.lit(longest)), lambda n: F.array_join(F.slice(paragraphs, i + 1, n), "\n\n")))
        .otherwise(F.array().cast("array<string>"))))
    units = F.array_distinct(F.concat(F.array("text"), F.when(F.size(paragraphs) > 1, runs).otherwise(
        F.array().cast("array<string>")), lines, _full_texts(F.col("text"))))
    found = (hinted.select("doc_key", F.posexplode(units).alias("at", "unit"))
             .select("doc_key", (F.col("at") == 0).alias("whole"), digest(F.col("unit")).alias("digest"))
             .join(known, "digest").groupBy("doc_key")
             .agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.max("whole").alias("is_license")))
    return (keyed.select("doc_id", "doc_key").join(found, "doc_key", "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("is_license", F.lit(False)).alias("is_license")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document carries."""
    return find_licences(table(spark, root, "documents"))
