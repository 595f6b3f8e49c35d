"""Catalogue of stored files: animal photos and trade documents.

Records name their file by a relative URL (``photos/000123.jpg``,
``docs/ventas/17.pdf``).  The attachments table lists the stored files, and
records are matched to them by URL, so a missing file or a record without a URL
shows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.text import is_blank
from herdbook.sources.tables import Ranch


def _relative(url: str) -> Column:
    return F.regexp_replace(F.trim(F.col(url)), "^/+", "")


def attachment_catalog(t: Ranch) -> DataFrame:
    """One row per animal photo and trade document with its file, and a status.

    status: 'linked' (file found), 'missing_file' (URL given, no such file) or
    'no_url' (nothing recorded).  Of files stored under one URL the last one
    counts.  Letter case matters, as it does when the file is fetched.
    """
    records = (t.animals.select(F.lit("animal_photo").alias("record_kind"), F.col("animal_id").alias("record_id"),
                                F.col("photo_url").alias("url"))
               .unionByName(t.trades.select(F.concat(F.lit("trade_"), F.col("side"), F.lit("_document"))
                                            .alias("record_kind"), F.col("trade_id").alias("record_id"),
                                            F.col("document_url").alias("url"))))
    files = (t.attachments.filter(~is_blank("url")).groupBy(_relative("url").alias("rel_path"))
             .agg(F.max(F.struct("stored_at", "attachment_id", "size_bytes")).alias("file")))
    joined = records.withColumn("rel_path", F.when(~is_blank("url"), _relative("url"))).join(files, "rel_path", "left")
    status = (F.when(is_blank("url"), F.lit("no_url")).when(F.col("file").isNull(), F.lit("missing_file"))
              .otherwise(F.lit("linked")))
    return joined.select("record_kind", "record_id", "url", "file.attachment_id",
                         F.col("file.size_bytes").alias("file_bytes"), "file.stored_at", status.alias("status"))


def attachment_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Animal photos and trade documents with their stored files, as the attachments table lists them."""
    return attachment_catalog(Ranch.open(spark, root))
