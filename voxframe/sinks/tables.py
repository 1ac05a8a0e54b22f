"""Table writers partitioned for later pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import utc_day


#: Packets of one connection that a writing task takes at most.
PACKETS_PER_RUN = 10_000


def write_packets(packets: DataFrame, path: str, mode: str = "append") -> None:
    """Write a packets table partitioned by the UTC date of its call start.

    Rows are clustered by call before writing so each call lands in few files
    within its date folder; a long connection is cut into runs of packets that
    different tasks write.
    """
    (
        packets.withColumn("call_date", utc_day("call_start"))
        .repartition("call_date", "call_id", F.floor(F.col("fragment_no") / PACKETS_PER_RUN))
        .sortWithinPartitions("call_date", "call_id", "channel", "conn_id", "fragment_no", "end_of_call")
        .write.mode(mode)
        .partitionBy("call_date")
        .parquet(path)
    )
