"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents its predecessor kept and is written before the next one
starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadtime.llm.common import set_aside, stored, table
from roadtime.llm.decontamination import benchmark_hits, contaminated
from roadtime.llm.minhash_dedup import without_near_duplicates
from roadtime.llm.packing import pack, vocabulary
from roadtime.llm.pii import replace_personal_data
from roadtime.llm.toxicity import fit_toxicity

#: Keeps surrogates of personal data alike between runs; set a key of your own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "replace-this-key")


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    plain, restored = set_aside(docs)
    return restored(model.score(plain).where("toxicity < 0.5"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    plain, restored = set_aside(docs)
    return restored(without_near_duplicates(plain))


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more is benchmark text."""
    plain, restored = set_aside(docs)
    return restored(benchmark_hits(plain, table(spark, data_dir, "benchmark")).where(~contaminated()))


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    plain, restored = set_aside(docs)
    done = restored(replace_personal_data(plain, SURROGATE_KEY))
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the token ids of all documents out to sequences of 2048."""
    return pack(docs, vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("personal data", replace_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
