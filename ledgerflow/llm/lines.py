"""Line deduplication: drop lines that many documents share, keeping one copy of each.

All of it is DataFrame work: normalised lines become hashes, the documents of
each hash are counted, and every document is put together again by position from
the lines that stay.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """A line as it is compared: no blanks around it, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def shared_line_places(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Where each text must give up lines: columns ``id``, ``text_hash`` and ``places`` (positions from 0).

    ``docs`` has the columns ``id``, ``text_hash`` and ``lines``. A line found in
    ``min_docs`` documents or more stays in the one with the largest id. Two
    hashes together identify a line across the corpus.
    """
    each = docs.select("id", "text_hash", F.posexplode(F.transform("lines", _key)).alias("place", "key"))
    held = each.where(F.char_length("key") >= min_chars).select(
        "id", "text_hash", "place", F.xxhash64("key").alias("a"), F.hash("key").alias("b")
    )
    shared = (
        held.select("id", "a", "b").distinct()
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("holders"), F.max("id").alias("keeper")).where(F.col("holders") >= min_docs)
    )
    dropped = held.join(shared, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    report: str = "line_report",
) -> DataFrame:
    """``docs`` with shared lines removed from the text, and a struct ``report`` of n_lines and n_dropped.

    A null text counts as one empty line and comes back empty. Rows that repeat
    an id are one document for the count and are all rewritten. Lines shorter
    than ``min_chars`` once normalised always stay. An empty table gives an empty
    result. Other columns may have any name; one named as ``report`` is replaced.
    """
    columns = [c for c in docs.columns if c != report]
    # The row travels as one struct, so that its names cannot meet those used here.
    rows = docs.select(
        F.struct(*columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _lines(F.col(text_col)).alias("lines")
    )
    places = shared_line_places(rows, min_chars, min_docs).select(F.struct("id", "text_hash").alias("of"), "places")
    joined = rows.join(places, F.struct("id", "text_hash").eqNullSafe(F.col("of")), "left")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    stays = F.transform(F.array_except(every, F.col("places")), lambda place: F.get("lines", place))
    kept = joined.select("row", "lines", F.when(F.col("places").isNull(), F.col("lines")).otherwise(stays).alias("kept"))
    return kept.select(
        *(F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns),
        F.struct(
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        ).alias(report),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document: line counts and a digest of the text."""
    out = drop_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "line_report.*", F.sha2("text", 256).alias("kept_sha256"))
