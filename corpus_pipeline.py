"""Corpus pipeline: from raw documents to a mix for training.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqspark.llm.decontamination import drop_contaminated
from aqspark.llm.ngram_join import keep_one_per_group
from aqspark.llm.personal_data import redact_personal_data
from aqspark.llm.quality_rules import fit_line_model, judge_quality
from aqspark.llm.source_mix import mixed_texts
from aqspark.session import run_folder
from aqspark.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, model).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often, and as far, as the mix of sources needs."""
    return mixed_texts(docs)


STAGES = [("quality rules", quality), ("n-gram Jaccard join", near_duplicates),
          ("benchmark decontamination", decontamination), ("personal data", personal_data),
          ("source mix", mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the shared
    folder of the session."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
