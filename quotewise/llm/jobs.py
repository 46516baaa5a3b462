"""Jobs over stored tables: ``(spark, data_dir)`` in, a DataFrame out.

Each runs one operator over the whole ``documents`` table (or
``embeddings``) and returns a compact row per document: ids, counts and
digests by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import decontaminate, lines, minhash, neighbours, packing, privacy, quality, repeats, tokenfiles, toxicity, vectors
from quotewise.llm.tables import table
from quotewise.sources.sinks import fresh_path


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents that were labelled as good text."""
    return labels.where("quality = 1").select("doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    found = decontaminate.contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.size("hit").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = table(spark, data_dir, "documents")
    judged = quality.judge(documents, trusted_ids(table(spark, data_dir, "labels")))
    return judged.select("doc_id", "lang", "perplexity", F.col("most").alias("max_perplexity"), "accepted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = lines.drop_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_removed", F.octet_length("text").cast("long").alias("n_bytes_kept"), F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    found = privacy.find_personal_data(table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*privacy.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in privacy.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.linked_vectors(table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document in five is held out from learning, by the CRC of its id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(documents.join(labels, "doc_id"))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files below the checkpoint folder, and report
    on each document from what is read back."""
    path = fresh_path(spark, "tokens")
    tokenfiles.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file())
    return tokenfiles.read_token_files(spark.read.schema(tokenfiles.FILE_SCHEMA).parquet(path))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.drop_repeated_strings(table(spark, data_dir, "documents")).drop("kept")
