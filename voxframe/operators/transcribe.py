"""Feeding audio to a user-supplied speech recognizer, conversations in parallel.

The recognizer is a factory the user provides; it is opened once per
partition on an executor.  For each conversation it receives the audio
chunks in order and returns the recognizer's reply messages (JSON text).  A
failure becomes an error reply and the job goes on.  Conversations are
hash-partitioned by id and sorted by chunk number within each partition, so
one task streams each conversation start to finish.

A recognizer factory is ``factory(options) -> recognizer`` where the
recognizer has ``transcribe(conversation_id, chunks) -> iterable of str``;
``chunks`` is an iterator of ``bytes``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "conversation_id string, seq bigint, ts timestamp, payload string, diagnostic string"


@dataclass(frozen=True)
class RecognizerOptions:
    """Recognizer request options, checked on the driver before any task runs."""

    endpoint: str = ""
    model: str = ""
    content_type: str = "audio/wav"
    result_mode: str = "complete"
    interim_results: bool = False
    max_alternatives: int = 3
    word_alternatives_threshold: float = 0.6
    keywords: tuple[str, ...] = field(default_factory=tuple)
    keywords_threshold: float = 0.3
    profanity_filter: bool = False
    smart_formatting: bool = False
    redaction: bool = False
    speech_sensitivity: float = 0.5
    background_suppression: float = 0.0
    character_insertion_bias: float = 0.0
    model_version: str = ""
    language_customization: str = ""
    acoustic_customization: str = ""
    customization_weight: float | None = None
    request_logging: bool = False
    max_retry_delay_s: float = 60.0

    def checked(self) -> "RecognizerOptions":
        if self.result_mode not in ("partial", "final", "complete"):
            raise ValueError("result_mode must be partial, final or complete")
        if self.max_alternatives <= 0:
            raise ValueError("max_alternatives must be above 0")
        if not 0.0 <= self.word_alternatives_threshold < 1.0:
            raise ValueError("word_alternatives_threshold must be in [0, 1)")
        if not 0.0 <= self.keywords_threshold < 1.0:
            raise ValueError("keywords_threshold must be in [0, 1)")
        for name in ("speech_sensitivity", "background_suppression"):
            if not 0.0 <= getattr(self, name) <= 1.0:
                raise ValueError(f"{name} must be in [0, 1]")
        if not -0.5 <= self.character_insertion_bias <= 1.0:
            raise ValueError("character_insertion_bias must be in [-0.5, 1]")
        if self.customization_weight is not None and not 0.0 <= self.customization_weight <= 1.0:
            raise ValueError("customization_weight must be in [0, 1]")
        if self.max_retry_delay_s < 1:
            raise ValueError("max_retry_delay_s must be at least 1")
        return self

    @property
    def effective_mode(self) -> str:
        """``partial`` without interim results is ``final``."""
        if self.result_mode == "partial" and not self.interim_results:
            return "final"
        return self.result_mode

    @property
    def effective_weight(self) -> float | None:
        """The weight of the customized language model; none without such a model."""
        return self.customization_weight if self.language_customization else None


class ByteCountRecognizer:
    """A stand-in recognizer for dry runs: it recognizes nothing.

    For each conversation it sends the handshake, one final result whose
    transcript states how many audio bytes arrived, and the closing state,
    so the whole chain (chunking, ordering, reply decoding) can run without
    a speech service.
    """

    def __init__(self, options: RecognizerOptions):
        self.options = options

    def transcribe(self, conversation_id: str, chunks: Iterator[bytes]) -> Iterable[str]:
        n = sum(len(c) for c in chunks)
        seconds = n / 8000.0
        yield json.dumps({"state": "listening"})
        yield json.dumps({
            "result_index": 0,
            "results": [{
                "final": True,
                "alternatives": [{
                    "transcript": f"{n} bytes ",
                    "confidence": 1.0,
                    "timestamps": [[f"{n}", 0.0, seconds]],
                    "word_confidence": [[f"{n}", 1.0]],
                }],
            }],
        })
        yield json.dumps({"state": "listening"})


def _responses(factory: Callable, options: RecognizerOptions, key: str, ts_col: str | None):
    opts = asdict(options)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recognizer = factory(RecognizerOptions(**opts))

        def rows():
            for pdf in batches:
                ts = pdf[ts_col] if ts_col else [None] * len(pdf)
                yield from zip(pdf[key], pdf["chunk"], ts)

        it = rows()
        head = next(it, None)
        while head is not None:
            conv = head[0]
            state = {"head": head, "last_ts": None}

            def audio():
                # Streams this conversation's chunks straight from the sorted input.
                while state["head"] is not None and state["head"][0] == conv:
                    _, chunk, ts = state["head"]
                    if ts is not None and (state["last_ts"] is None or ts > state["last_ts"]):
                        state["last_ts"] = ts
                    state["head"] = next(it, None)
                    if chunk is not None:
                        yield bytes(chunk)

            out = []
            try:
                for msg in recognizer.transcribe(conv, audio()):
                    out.append(msg)
            except Exception as exc:
                out.append(json.dumps({"error": f"{type(exc).__name__}: {exc}"}))
            for _ in audio():
                pass
            when = state["last_ts"] if state["last_ts"] is not None else pd.Timestamp.now(tz="UTC")
            yield pd.DataFrame({
                "conversation_id": [conv] * len(out),
                "seq": pd.array(range(len(out)), dtype="int64"),
                "ts": pd.to_datetime([when] * len(out), utc=True),
                "payload": out,
                "diagnostic": [None] * len(out),
            })
            head = state["head"]

    return run


def transcribe(
    chunks: DataFrame,
    recognizer: Callable = ByteCountRecognizer,
    options: RecognizerOptions | None = None,
    key: str = "conversation_id",
    order: str = "chunk_no",
    ts_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Send each conversation's chunks, in order, to the recognizer; return its replies.

    ``chunks`` has ``key``, ``order`` and ``chunk`` (binary, null on end
    markers).  Task retries re-send a conversation, so persist the replies
    before branching off them.
    """
    options = (options or RecognizerOptions()).checked()
    cols = [key, order, "chunk"] + ([ts_col] if ts_col else [])
    data = chunks.select(*cols)
    data = data.repartition(partitions, key) if partitions else data.repartition(key)
    data = data.sortWithinPartitions(key, order)
    return data.mapInPandas(_responses(recognizer, options, key, ts_col), RESPONSE_SCHEMA)
