"""The corpus operators applied to a folder of tables, one <table>.parquet each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm import (bpe, language, mixing, near_duplicates as nd, packing, personal_data as pd, repeated_passages,
                           resampling, toxicity, vector_codes, vector_search, web_archive)
from fleetcare.llm.runtime import prepare
from fleetcare.sources.storage import run_folder

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Every fifth document by checksum of its id; models never learn from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group by two-word shingles at a similarity of 0.8."""
    return nd.near_duplicates(table(spark, folder, "documents"), width=2)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of `labels.toxic` that has not seen the held-out documents."""
    labels = table(spark, folder, "labels").where(~held_out())
    return toxicity.train_toxicity_model(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with those the model could not learn from marked."""
    score = toxicity.toxicity(toxicity_model(spark, folder), F.col("text"))
    return table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages of 35 words that occur elsewhere are cut."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents")).drop("kept_text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       language.predicted_language(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, by best fit.

    tokenizers: the folder with the tokenizer files, by default $TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), path))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture that gives small sources more room, by text length."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("length"))
    return mixing.mix(docs, F.col("length"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document; counts and checksum cover the strict ones, which secrets never are."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", pd.personal_data(pd.train_span_model(docs), F.col("text")).alias("found"))
    strict = F.filter("found", lambda span: span["strict"])
    kinds = F.array(*map(F.lit, pd.KINDS))
    line = lambda spans: F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(kinds, span["kind"] + 1), span["start"].cast("string"), span["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("strict", lambda span: span["kind"] == kind)).cast("long")
    return found.withColumn("strict", strict).select(
        "doc_id", *(count(at).alias(f"n_{kind}") for at, kind in enumerate(pd.KINDS) if kind != "secret"),
        F.sha2(line(F.col("strict")), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten closest vectors to every hundredth one, against all rows."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all pages to deduplicated archives and return the headers read back from them."""
    prepare(spark)
    archives = run_folder(spark, "web-archive", output)
    web_archive.write_archives(table(spark, folder, "pages"), archives)
    return web_archive.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_codes_of_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four codebook entries, with its squared error and that of all vectors of its label."""
    prepare(spark)
    coded, codebooks = vector_codes.compress(table(spark, folder, "embeddings"), keep=("vec_id", "label"))
    digest = hashlib.sha256(",".join(str(value) for own in codebooks for value in own.ravel().tolist()).encode()).hexdigest()
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn by likeness to the benchmark texts."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
