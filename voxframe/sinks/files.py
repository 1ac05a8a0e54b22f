"""Text and delimited file writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_transcript_files(lines: DataFrame, path: str) -> None:
    """One text file per conversation (``conversation=<id>/part-*.txt``), lines in order.

    Each conversation goes to one task, sorted by ``seq`` and completion, so
    its file is complete and ordered; conversations are written in parallel.
    Ids are URL-encoded in the folder name, so no two share a folder.
    """
    key = F.url_encode("conversation_id").alias("conversation")
    (
        lines.select(key, "conversation_id", "seq", "completed", "line")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "conversation_id", "seq", "completed")
        .select("conversation", "line")
        .write.mode("append")
        .partitionBy("conversation")
        .text(path)
    )
