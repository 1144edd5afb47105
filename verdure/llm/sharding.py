"""Contiguous shards of near-equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.totals import with_running_totals


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Cut the documents, in order of ``doc_id``, into ``shards`` runs of near-equal bytes.

    A document's size is its text's UTF-8 bytes plus one (the line end of a written
    file), so empty and null texts count too. The running size over all documents is cut
    at equal targets, and a document goes where its middle byte falls; a shard is
    therefore at most one document away from its target.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``slot`` counts
    the documents of a shard from 0, and ``grown_shard`` is null, since adding a shard
    moves the cuts. Null ids come first, rows that share an id are all placed, columns
    besides ``doc_id`` and ``text`` are ignored, and an empty table gives no rows.
    """
    text = F.col("text").cast("binary")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    placed = with_running_totals(sized, [F.col("doc_id"), F.col("text_crc32")], {"_before": F.col("size"), "_row": F.lit(1)})
    middle = F.col("_before") + F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.col("_before_in_all")), F.lit(shards - 1))
    placed = placed.withColumn("shard", shard.cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("_row") - F.col("_first")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
