"""Pipeline stages: operators whose decisions are applied to the documents.

Every stage takes (spark, documents, folder) and returns the documents it keeps with their
columns unchanged, except the last, which returns where each document lies in the token files.
An empty table gives an empty one. Decisions hold for a row, known by its id and its text, so
rows that lack an id or share one with another text are judged on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import contamination, mixing, simhash, toxicity
from fleetspark.llm.queries import TOXIC_FROM, stored_tokens
from fleetspark.sources.tables import read_table


def _rows(documents: DataFrame) -> DataFrame:
    """``text`` beside the whole row and its ``key``, which orders rows by id, those without one last."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), "text", key.alias("key"))


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches the limit; ``labels`` of the folder teach it.

    Null and empty texts stay.
    """
    model = toxicity.train(documents, read_table(spark, folder, "labels"))
    scored = toxicity.score_documents(_rows(documents).select("row", "text"), model)
    return scored.where(F.col("toxicity.score") < TOXIC_FROM).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays.

    Documents without an id count as the last ones of their group. A row that is repeated with
    its id and text stays once. Texts without words are near-duplicates of each other.
    """
    rows = _rows(documents)
    groups = simhash.near_duplicates(rows.select("key", "text"), id_column="key")
    rest = rows.join(groups.where(F.col("key") != F.col("component_id")).select("key").distinct(), "key", "left_anti")
    repeated = groups.where(F.col("key") == F.col("component_id")).groupBy("key").count().where("count > 1").select("key")
    once = rest.join(repeated, "key", "left_semi").groupBy("key").agg(F.min("row").alias("row"))
    return rest.join(repeated, "key", "left_anti").select("row").unionByName(once.select("row")).select("row.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat texts of the folder's ``benchmark``; null texts stay."""
    rows = _rows(documents)
    found = contamination.contamination(rows.select("key", "text"), read_table(spark, folder, "benchmark"), id_column="key")
    return rows.join(found.where("contaminated").select("key").distinct(), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents occur as often as a mix of the sources to their weights takes them.

    A document without words adds nothing to the mix, so it may be in it.
    """
    rows = documents.select("doc_id", "source", "text", F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    mixed = mixing.mix_sources(rows, mixing.cyclic_weights(3, 1, 2))
    return mixed.where("_passes > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_passes")))).select("row.*")


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write all documents as token ids; returns each one's place, length and checksum as read back."""
    return stored_tokens(spark, documents)
