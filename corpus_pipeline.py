"""From raw documents to encoded training text, in stages that each keep what the next one needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.decontamination import drop_contaminated
from tagloom.llm.languages import UNDETERMINED, fit_languages, identify_languages
from tagloom.llm.ngram_join import drop_near_duplicates
from tagloom.llm.repeated_bytes import remove_repeated_bytes
from tagloom.llm.sentencepieces import encode_texts, read_model
from tagloom.session import configure, work_dir


def keep_identified(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents whose text has a language: those without any letter go.

    If no language can be learned from ``docs``, every text with a letter stays.
    """
    configure(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify_languages(docs.select("text", F.struct("*").dropFields("text").alias("_rest")), model)
    columns = [F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns]
    return named.where(F.col("lang_pred") != UNDETERMINED).select(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents without the long passages that occur more than once among them."""
    configure(spark)
    return remove_repeated_bytes(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    configure(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{data}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents as piece ids, with their text for reference."""
    configure(spark)
    return encode_texts(docs, read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language ID", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """The documents below ``data`` after all stages, each stage written before the next reads it."""
    configure(spark)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, data).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
