"""Shared steps of the document operators on DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1


def cut(df: DataFrame) -> DataFrame:
    """Materialise a small frame in the shared folder of ``spark.checkpoint.dir``,
    so that it is computed once and survives the loss of executors."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder all executors share")
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def row_key(doc_id: str, text: str) -> Column:
    """Key of a row: rows that share it have the same id and text, so they get
    the same result. Ids alone may be null or repeated."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``doc_id``, ``text`` of every row, whatever other columns exist."""
    return docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """All columns of a row in one struct ``row``, so that names added beside it can't clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
