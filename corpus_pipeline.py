"""From raw documents to token ids: filter, remove duplicates, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it
kept and ``sf_dir`` the folder of input tables. All but the last return the columns of
``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.llm.mixing import mix_sources
from verdure.llm.pieces import encode_pieces
from verdure.llm.quality import rate_quality
from verdure.llm.queries import tokenizer_file
from verdure.llm.repeats import remove_repeats
from verdure.llm.simhash import near_duplicates
from verdure.llm.tables import saved
from verdure.sources.scratch import scratch_root


def _packed(docs: DataFrame, *keys: str) -> DataFrame:
    """Whole rows as one column, beside the columns that a join needs: no name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *keys, F.xxhash64("text").alias("text_key"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted texts of their language.

    Null and empty texts stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rated = rate_quality(docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_key")), labels, name="_perplexity", verdict="_accepted")
    junk = rated.where("NOT _accepted").select(F.col("lang").alias("_lang"), F.col("text_key").alias("_key")).distinct()
    # As long as junk is rare, Spark broadcasts its keys and no text is shuffled.
    return docs.join(saved(junk), docs["lang"].eqNullSafe(F.col("_lang")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Null and empty texts are one group. Of equal rows one stays.
    """
    groups = near_duplicates(docs).groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    firsts = groups.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    kept = _packed(docs, "doc_id").join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
    once = F.row_number().over(Window.partitionBy("first_key", "first_id").orderBy(F.lit(0)))
    return _unpacked(kept.withColumn("once", once).where("once = 1"), docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occurred earlier; others keep their layout.

    ``n_chars`` follows the text. Null texts stay null.
    """
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Null and empty texts are never taken, and equal rows share their copies out.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    taken = mix_sources(docs, labels=labels).groupBy("doc_id", "source", "text_key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    taken = taken.where("copies > 0").withColumnsRenamed({"doc_id": "taken_id", "source": "taken_source", "text_key": "taken_key"})
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("text_key") == F.col("taken_key"))
    turn = F.row_number().over(Window.partitionBy("text_key", "doc_id", "source").orderBy(F.lit(0)))
    copies = F.floor((F.col("copies") - F.col("turn")) / F.col("rows")) + 1
    rows = _packed(docs, "doc_id", "source").join(taken, same).withColumn("turn", turn)
    return _unpacked(rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their SentencePiece pieces; null texts have null."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_junk),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", drop_repeats),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
