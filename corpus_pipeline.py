"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the one before it has kept, as a table, and
returns its own; the last returns what it has written for every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm import decontamination, jobs, quality, simhash, source_mix
from settlewatch.llm.common import free_name, read_table
from settlewatch.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a quality score of 0.7 or more; an empty text is scored like any other."""
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words form one group, and rows without an id take part."""
    return simhash.one_of_each_group(docs, shingle=3, max_bits=2)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items; texts without words stay as they are."""
    return decontamination.decontaminate(docs, read_table(spark, base_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources have the wanted shares.

    Texts without words count for nothing: they stay once or twice if all of their source do, else they go.
    """
    mix = free_name(docs, "mix")
    return source_mix.repeated(source_mix.mix_sources(docs, out=mix), mix)


def tokenized_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the written token ids; an empty text has the end id alone."""
    return jobs.stored_tokens(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("source_mix", mixed_documents),
    ("token_blocks", tokenized_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``, writing each result before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"stage-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
