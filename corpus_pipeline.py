"""A training corpus from raw documents: good ones, one of each near-duplicate group, without
passages that repeat, with languages in their target shares, packed into windows.

    spark-submit corpus_pipeline.py <folder with the tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.mixing import LANGUAGE_TARGETS, mixed
from blotter.llm.near_dedup import keep_first
from blotter.llm.packing import packed, vocabulary_path
from blotter.llm.quality import keep_good
from blotter.llm.storage import read, stored
from blotter.llm.suffix_dedup import remove_repeats

#: Bytes from which a repeated passage is removed. Passages of over 50 words are to go, and in good
#: documents only about 5 in a million stretches of 51 words are shorter.
PASSAGE = 240


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good(docs, read(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_first(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_repeats(docs, PASSAGE)


def mixed_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed(docs, LANGUAGE_TARGETS)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed(docs, vocabulary_path())


STAGES = [
    ("good documents", good_documents),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("language mix", mixed_languages),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages in turn. Each starts from the stored result of the one before."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
