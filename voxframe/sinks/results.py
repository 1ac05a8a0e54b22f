"""Writing and delivering result rows."""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timecols import utc_day
from ..runtime import materialize


def _flat_for(fmt: str, df: DataFrame) -> DataFrame:
    """Delimited text cannot hold nested values: arrays, maps and structs become JSON text."""
    if fmt != "csv":
        return df
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


#: Delimited-text dialect of result files: a header line, fields quoted with '"' and
#: quotes doubled (RFC 4180), white space and line breaks inside text kept as they are.
#: Read the files back with the same options plus ``multiLine``.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_results(
    results: DataFrame,
    path: str,
    fmt: str = "parquet",
    by: str = "call",
    per_group_folders: bool = False,
) -> DataFrame:
    """Append result rows grouped per call or per call and channel; never overwrite.

    Output is partitioned by the UTC date of ``ts`` and each group's rows are
    clustered into one file of its date folder.  ``per_group_folders`` adds a
    folder per call (and channel), which suits small archives only.  Returns
    one row per written group: ``call_id, channel`` (0 when by call) and
    ``rows``.
    """
    if fmt not in ("csv", "json", "parquet"):
        raise ValueError("fmt must be 'csv', 'json' or 'parquet'")
    if by not in ("call", "channel"):
        raise ValueError("by must be 'call' or 'channel'")
    keys = ["call_id"] + (["channel"] if by == "channel" else [])
    df = results.withColumn("date", utc_day("ts"))
    parts = ["date"] + (keys if per_group_folders else [])
    out = _flat_for(fmt, df).repartition(*["date", *keys]).sortWithinPartitions(*keys, "ts")
    writer = out.write.mode("append").partitionBy(*parts).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)
    counts = results.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    if by == "call":
        counts = counts.withColumn("channel", F.lit(0))
    return counts.select("call_id", F.col("channel").cast("int"), "rows")


Sender = Callable[[list[str]], list[tuple[int, str | None]]]


def acknowledge_all(batch: list[str]) -> list[tuple[int, str | None]]:
    """A sender that accepts every row without sending it anywhere (dry run)."""
    return [(200, None) for _ in batch]


def deliver_results(
    results: DataFrame,
    send: Sender = acknowledge_all,
    key: tuple[str, ...] = ("conversation_id", "seq", "completed"),
    batch_size: int = 100,
    max_attempts: int = 3,
    max_delay_s: float = 60.0,
) -> DataFrame:
    """Post each row as JSON through ``send`` and return one receipt per row.

    ``send`` takes a list of JSON documents and returns ``(status, error)``
    per document.  Rows go out from the executors in batches; a failed batch
    or document is retried with exponential back-off (at most
    ``max_attempts`` tries, waits capped at ``max_delay_s``), and a row that
    still fails gets a ``failed`` receipt instead of failing the job.  The
    key columns travel in each document so the receiver can drop repeats
    that a retried task sends again.  Rows are sent when this function is
    called; the returned table is the written log of receipts, so reading it
    sends nothing again.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in results.columns]))
    rows = results.select(*[F.col(c) for c in key], doc.alias("_doc"))
    out_schema = T.StructType(
        [f for f in rows.schema.fields if f.name != "_doc"]
        + [
            T.StructField("status", T.StringType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("attempts", T.IntegerType()),
            T.StructField("posted_at", T.TimestampType()),
            T.StructField("acked_at", T.TimestampType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                docs = list(part["_doc"])
                result = [(None, "not sent")] * len(docs)
                attempts = [0] * len(docs)
                posted = [None] * len(docs)
                acked = [None] * len(docs)
                pending = list(range(len(docs)))
                for attempt in range(1, max_attempts + 1):
                    if not pending:
                        break
                    now = pd.Timestamp.now(tz="UTC")
                    try:
                        answers = send([docs[i] for i in pending])
                    except Exception as exc:
                        answers = [(None, f"{type(exc).__name__}: {exc}")] * len(pending)
                    done = pd.Timestamp.now(tz="UTC")
                    still = []
                    for i, (status, err) in zip(pending, answers):
                        attempts[i] = attempt
                        posted[i] = now
                        result[i] = (status, err)
                        if status is not None and 200 <= int(status) < 300:
                            acked[i] = done
                        else:
                            still.append(i)
                    pending = still
                    if pending and attempt < max_attempts:
                        time.sleep(min(2 ** (attempt - 1), max_delay_s))
                out = part.drop(columns=["_doc"]).copy()
                out["status"] = ["delivered" if a is not None else "failed" for a in acked]
                out["http_status"] = pd.array([r[0] for r in result], dtype="Int32")
                out["attempts"] = pd.array(attempts, dtype="Int32")
                out["posted_at"] = pd.to_datetime(posted, utc=True)
                out["acked_at"] = pd.to_datetime(acked, utc=True)
                out["error"] = [r[1] for r in result]
                yield out

    return materialize(rows.mapInPandas(run, out_schema), results.sparkSession, "receipts")


