"""Prepares a text corpus for language-model training, from raw documents to token files.

Each stage takes what its predecessor kept: a DataFrame with the columns of ``documents``.
Run it with ``run(spark, folder)`` over a folder with the tables ``documents``, ``labels``
and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.llm import stages
from fleetspark.session import new_work_dir
from fleetspark.sources.tables import read_table

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("keep one of near-duplicates", stages.keep_one_of_near_duplicates),
    ("drop benchmark texts", stages.drop_contaminated),
    ("mix sources", stages.mix),
    ("write token ids", stages.write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    documents = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{new_work_dir(spark, f'corpus-stage-{number}')}/kept"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
