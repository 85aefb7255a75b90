"""CSV folders and plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Options that write CSV text exactly: header, doubled quotes, white space kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, target: str, **options) -> None:
    """Replace the folder ``target`` with ``df`` as CSV parts with a header row."""
    df.write.mode("overwrite").options(**{**CSV_WRITE_OPTIONS, **options}).csv(target)


def similarity_lines(scores: DataFrame) -> DataFrame:
    """``wallet_1,wallet_2,score`` per pair, without header or quoting."""
    line = F.concat_ws(",", F.col("wallet_1"), F.col("wallet_2"), F.col("similarity").cast("string"))
    return scores.select(line.alias("value"))


def write_lines(scores: DataFrame, target: str, compression: str = "gzip") -> None:
    """Replace the folder ``target`` with one text line per scored pair, in compressed files unless told otherwise."""
    similarity_lines(scores).write.mode("overwrite").text(target, compression=compression)
