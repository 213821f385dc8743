"""The corpus pipeline: from raw documents to a mixed training corpus.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns the mixture.  Stages are written
as Parquet under the session's checkpoint folder and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontaminate, language, mixing, secrets, simhash
from lakeshore.llm.scratch import Scratch


def set_aside(docs: DataFrame, result: str) -> tuple[DataFrame, list[Column]]:
    """The documents with room for a column ``result``, and their own columns to select afterwards."""
    kept = f"own_{result}"
    while kept in docs.columns:
        kept += "_"
    return docs.withColumnRenamed(result, kept), [F.col(kept).alias(name) if name == result else F.col(f"`{name}`") for name in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language of the text; texts without a letter go.

    When no document has a language to learn from, the others stay as they are.
    """
    model = language.train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(language.LETTER))
    free, own = set_aside(docs, "language")
    judged = language.identify_language(free, model)
    known = judged.where(F.col("language.lang") != language.UNDETERMINED)
    return known.withColumn("lang", F.col("language.lang")).select(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a considerable part is benchmark text."""
    free, own = set_aside(docs, "found")
    found = decontaminate.find_passages(free, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~decontaminate.is_contaminated()).select(own)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; ``n_chars`` follows the new text."""
    masked = secrets.redact_secrets(docs, secrets.scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: a row per document and pass, with the words taken of it.

    ``slot`` is the place in the schedule.  A document cut by the end of its
    source's share gives only the words taken.
    """
    return mixing.mixture_rows(docs)


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark, "pipeline")
    for _, stage in STAGES:
        read, docs = docs, scratch.save(stage(spark, docs, sf_dir))
        scratch.drop(read)
    return docs
