"""Writing recordings in the four-file layout or as one Parquet table."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import qualified
from ..operators.recordings import recording_files

#: One row per written file.
LISTING_SCHEMA = "call_id string, channel int, file_name string, length bigint"
_LISTING_COLUMNS = ["call_id", "channel", "file_name", "length"]


def _open_folder(folder: str):
    """The file system and path of a qualified folder, created if missing."""
    from pyarrow import fs as pafs

    if folder.startswith("file:"):
        filesystem, base = pafs.LocalFileSystem(), folder.removeprefix("file:")
    else:
        filesystem, base = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(base, recursive=True)
    return filesystem, base


def _write_files(folder: str):
    """Partition function writing the ``content`` of each row to its ``file_name`` in ``folder``.

    Each file is written under a unique temporary name and then moved into
    place, so a retried task (after a lost executor) rewrites the same bytes
    and a reader never sees a partial file.
    """
    def run(batches):
        filesystem, base = _open_folder(folder)
        for pdf in batches:
            lengths = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                data = bytes(content) if content is not None else b""
                final = f"{base}/{name}"
                tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, final)
                lengths.append(len(data))
            yield pdf.assign(length=pd.Series(lengths, dtype="int64", index=pdf.index))[_LISTING_COLUMNS]

    return run


def _stream_leg_files(folder: str, suffix: str = "-mulaw.bin"):
    """Partition function appending each leg's packets, in order, to the leg's one file.

    Input rows are ``call_id, channel, speech``, clustered by leg and sorted by
    packet number within each partition.  A leg's file is open only while its
    rows stream past, so memory stays at one Arrow batch however long the leg
    is.  Each file is written under a unique temporary name and moved into
    place when the leg ends, so a retried task rewrites it whole.
    """
    def run(batches):
        filesystem, base = _open_folder(folder)
        state = {"key": None, "out": None, "tmp": None, "final": None, "n": 0}

        def finish():
            state["out"].close()
            filesystem.move(state["tmp"], state["final"])
            call_id, channel = state["key"]
            return (call_id, int(channel), f"{call_id}-{channel}{suffix}", state["n"])

        for pdf in batches:
            done = []
            for call_id, channel, chunk in zip(pdf["call_id"], pdf["channel"], pdf["speech"]):
                key = (call_id, channel)
                if key != state["key"]:
                    if state["key"] is not None:
                        done.append(finish())
                    name = f"{call_id}-{channel}{suffix}"
                    state.update(key=key, n=0, final=f"{base}/{name}", tmp=f"{base}/.{name}.{uuid.uuid4().hex}.tmp")
                    state["out"] = filesystem.open_output_stream(state["tmp"])
                if chunk is not None:
                    data = bytes(chunk)
                    state["out"].write(data)
                    state["n"] += len(data)
            if done:
                yield pd.DataFrame(done, columns=_LISTING_COLUMNS)
        if state["key"] is not None:
            yield pd.DataFrame([finish()], columns=_LISTING_COLUMNS)

    return run


def _listed(written: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks once, keep their listing beside the files, and return this run's listing."""
    path = f"{folder.rstrip('/')}/_listing/{uuid.uuid4().hex}"
    written.write.parquet(path)
    return written.sparkSession.read.parquet(path)


def write_named_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the ``content`` of each row to its ``file_name`` in ``folder``; returns the listing."""
    return _listed(files.mapInPandas(_write_files(qualified(files.sparkSession, folder)), LISTING_SCHEMA), folder)


def stream_recordings(legs: DataFrame, audio: DataFrame, folder: str) -> DataFrame:
    """Store recordings in the four-file layout without assembling any leg in memory.

    ``legs`` has one row per leg with the metadata columns of
    :func:`voxframe.operators.recordings.recording_files`; ``audio`` has
    ``call_id, channel, fragment_no, speech`` for the packets of each leg.
    Returns one row per written file: ``call_id, channel, file_name, length``.
    """
    target = qualified(legs.sparkSession, folder)
    meta = recording_files(legs.withColumn("speech", F.lit(None).cast("binary"))).filter(
        F.col("file_name").endswith("-metadata.json")
    )
    ordered = (
        audio.select("call_id", "channel", "fragment_no", "speech")
        .repartition("call_id", "channel")
        .sortWithinPartitions("call_id", "channel", "fragment_no")
        .select("call_id", "channel", "speech")
    )
    written = meta.mapInPandas(_write_files(target), LISTING_SCHEMA).unionByName(
        ordered.mapInPandas(_stream_leg_files(target), LISTING_SCHEMA)
    )
    return _listed(written, folder)


def write_recordings(recordings: DataFrame, folder: str, layout: str = "files") -> DataFrame:
    """Store assembled recordings; returns one row per written file (``file_name, length``).

    ``layout='files'`` writes ``<call_id>-<ch>-metadata.json`` and
    ``<call_id>-<ch>-mulaw.bin`` per leg into ``folder``, readable again by
    :func:`voxframe.operators.recordings.read_recordings`;
    ``layout='parquet'`` writes one Parquet table with the same two rows per leg.
    The returned DataFrame is the written listing, read back.
    """
    files = recording_files(recordings)
    if layout == "parquet":
        files.select("file_name", "content").write.mode("append").parquet(folder)
        listing = recordings.sparkSession.read.parquet(folder)
        return listing.select("file_name", F.octet_length("content").cast("long").alias("length"))
    if layout != "files":
        raise ValueError("layout must be 'files' or 'parquet'")
    target = qualified(recordings.sparkSession, folder)
    return _listed(files.mapInPandas(_write_files(target), LISTING_SCHEMA), folder).select("file_name", "length")


def read_written_recordings(spark, folder: str) -> DataFrame:
    """The files written by :func:`write_recordings` as a ``recording_files``-shaped table."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*-*")
        .load(folder)
        .filter(~F.col("path").contains("/_listing"))
        .select(
            F.regexp_replace("path", "^file:", "").alias("path"),
            "modificationTime",
            "length",
            "content",
        )
        .withColumnRenamed("modificationTime", "modification_time")
    )
