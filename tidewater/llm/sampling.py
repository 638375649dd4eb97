"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, doc_id: str, text: str,
                    label: str) -> DataFrame:
    """``label`` and ``text`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    The choice does not depend on how the tables are partitioned.  Only the
    chosen ids meet the texts; null labels and ids are left out.
    """
    known = docs.select(F.col(doc_id).alias("id")).join(
        labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).dropna(), "id")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows).dropDuplicates(["id"])
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(chosen, "id").select("label", "text"))
