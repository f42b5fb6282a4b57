"""The corpus operators with production settings over the tables of a data folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import contamination, exact_copies, licences, line_runs, merkle, mixing, passages, secret_spans, simhash, token_store, toxicity, url_rules, whitening
from fleetspark.session import new_work_dir
from fleetspark.sources.tables import read_table

TOXIC_FROM = 0.7
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), mixing.cyclic_weights(3, 1, 2))
    return mixed.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_passes") * F.col("_size")).alias("taken"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most two bits apart."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the spans of the sentences to blame."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(documents, read_table(spark, folder, "labels"))
    return toxicity.score_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(toxicity.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("toxicity.starts").alias("offending_starts"), F.col("toxicity.ends").alias("offending_ends"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark texts."""
    return contamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and read every document back from the files."""
    return stored_tokens(spark, read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The token store's answer per document; the tokenizer lies in ``TOKENIZER_DIR``."""
    path = f"{new_work_dir(spark, 'token-shards')}/shards"
    token_store.write_token_shards(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return token_store.read_token_shards(spark, path)


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more lines, or of fewer long ones, that an earlier document already has."""
    return line_runs.repeated_runs(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, and which copies go."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that state a licence, and which."""
    return licences.licence_notices(read_table(spark, folder, "documents"))


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a manifest of all documents, and a drill that spots changed texts.

    In a fifth of the documents the text is put in lower case before it is checked against the
    manifest, so those with a capital letter must fail.
    """
    documents = read_table(spark, folder, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", merkle.digest_of(*columns, F.col("text")).alias("leaf"), merkle.digest_of(*columns, changed).alias("found"))
    proven = merkle.with_proofs(leaves).withColumn("folded_root", merkle.fold(F.col("found"), F.col("merkle.path")))
    beside = F.array_join(F.transform("merkle.path", lambda s: F.concat(s["before"], s["after"])), "")
    return proven.select(
        "doc_id", "leaf", "merkle.subroot", "merkle.root", F.sha2(beside, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("merkle.root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the strongest components of all, one row per component."""
    whitened = whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    by_component = F.posexplode(F.arrays_zip("whitening.values", "whitening.explained")).alias("_nth", "_of")
    return whitened.select("vec_id", "whitening", by_component).select(
        "vec_id", (F.col("_nth") + 1).alias("component"), "whitening.n", "whitening.deviation",
        F.col("_of.values").alias("whitened"), F.col("_of.explained").alias("explained"), "whitening.identity_error",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and where all of them stand."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_spans.find_secrets(documents, secret_spans.train(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
