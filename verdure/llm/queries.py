"""Jobs that apply the package's operators to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm.html_text import extract_text
from verdure.llm.lexical import ranked_search
from verdure.llm.mixing import mix_sources
from verdure.llm.near_vectors import near_vectors
from verdure.llm.nearest import nearest
from verdure.llm.pieces import decode_pieces, encode_pieces
from verdure.llm.quality import rate_quality
from verdure.llm.repeats import without_repeats
from verdure.llm.sharding import shard_by_bytes
from verdure.llm.simhash import near_duplicates
from verdure.llm.spelling import spelling_forms, word_counts
from verdure.llm.top_products import top_products


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    Only the Spark driver reads it; tasks get its content.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen contiguous shards of all documents, of near-equal bytes."""
    return shard_by_bytes(_table(spark, root, "documents"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings, with one to keep from each group."""
    return near_vectors(_table(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(_table(spark, root, "documents"), labels=_table(spark, root, "labels")).drop("text_key", "copies")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document, and whether they give its text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, root, "documents").select("doc_id", "text"), model)
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(_table(spark, root, "pages"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and the verdict."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    return rate_quality(docs, _table(spark, root, "labels")).drop("text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    cut = without_repeats(_table(spark, root, "documents"), digest=True)
    return cut.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty embeddings with the largest inner product for every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """The common form of each word of all documents, some of which lose a letter first."""
    return spelling_forms(word_counts(_table(spark, root, "documents"), every=31))


def item_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
