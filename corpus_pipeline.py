"""Turn the documents table into packed training sequences.

Five stages, in order: drop toxic documents, keep one of each group of near duplicates, mask
personal data, mix the sources to their target weights, and pack the tokens into sequences.
Each stage takes what the one before kept, written as Parquet and read again, so a lost
executor never sends the work back past the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm import jobs, mixing, near_duplicates, packing, personal_data, toxicity
from fleetcare.llm.runtime import prepare
from fleetcare.sources.storage import run_folder, write_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half; the model learns from the labels table."""
    labels = jobs.table(spark, folder, "labels").where(~jobs.held_out())
    score = toxicity.toxicity(toxicity.train_toxicity_model(docs, labels), F.col("text"))
    return docs.withColumn("_toxicity", score).where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with addresses, card and phone numbers replaced by their kind."""
    masked = personal_data.masked(personal_data.train_span_model(docs), F.col("text"))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their slot in the mixture; those of sources short of their weight come more than once."""
    mixed = mixing.mix(docs, F.length("text"))
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot").select(*docs.columns, "mix_slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each piece of a document with its sequence and place there; sequences follow the mixture."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    packed = packing.pack(packing.token_pieces(docs, tokenizer, place="mix_slot"))
    return packing.in_order(packed, "mix_slot").drop("mix_slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents` in `folder`; intermediate tables go to a new shared folder."""
    prepare(spark)
    docs, output = jobs.table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, folder), f"{output}/{name}")
    return docs
