"""Corpus reports over a folder of Parquet tables, one function per report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontaminate, language, licenses, minhash, mixing, prefixes, repeats, runs, secrets, simhash, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(folds: int) -> Column:
    """The document's fold, from the checksum of its id; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_groups(documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.find_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    return mixing.Mixture(documents(spark, folder)).taken().select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    found = licenses.scan_licenses(documents(spark, folder))
    joined = [F.array_join(f"licenses.{name}", ",").alias(name) for name in ("base_labels", "labels")]
    return found.select("doc_id", *[f"licenses.{name}" for name in ("n_words", "n_base", "first_word", "last_word")], *joined, "licenses.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in three is held out."""
    docs = documents(spark, folder)
    held_out = fold(3) == 1
    guessed = language.identify_language(docs, language.train_language_model(docs.where(~held_out)))
    return guessed.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; one fold in five is held out."""
    docs = documents(spark, folder)
    held_out = fold(5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(docs.where(~held_out), labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible credential in the documents, masked, with its verdict."""
    judged = secrets.scan_secrets(documents(spark, folder))
    shown = F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))
    masked = F.concat(F.left("value", shown), F.repeat(F.lit("*"), F.length("value") - shown))
    return judged.select("doc_id", "number", masked.alias("value"), F.length("value").alias("length"), "probability", "is_secret")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents."""
    found = repeats.remove_repeats(documents(spark, folder))
    return found.select("doc_id", *[F.col(f"repeats.{name}") for name in ("n_bytes", "n_removed", "n_spans")], F.col("repeats.sha256").alias("kept_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words of every document, and its text without the repeats."""
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    found, strongest = F.col("runs.found"), F.col("runs.strongest")
    return runs.collapse_runs(docs).select(
        "doc_id", F.size(found).cast("long").alias("n_runs"), strongest.start.alias("start"), strongest.length.alias("length"), strongest.period.alias("period"),
        F.expr("1000 * runs.strongest.length div runs.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(found, line), ""), 256).alias("runs_sha256"), F.sha2("runs.kept", 256).alias("collapsed_sha256"),
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations: a row per node, with a digest of those that end there."""
    trie = prefixes.PrefixTrie(turns, conversations)
    return trie.nodes().join(trie.end_digests(), prefixes.NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(prefixes.NO_IDS)).alias("ends_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under links of similar shingle sets."""
    groups = minhash.near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
