"""Streaming jobs, re-exported for scheduling."""

from ..streaming.jobs import (  # re-exported job entry points
    stream_arrival_rate,
    stream_call_results,
    stream_calls,
    stream_packets,
    stream_utterances,
    transcribe_live_stream,
    watch_files,
)

__all__ = ["stream_arrival_rate", "stream_call_results", "stream_calls", "stream_packets", "stream_utterances", "transcribe_live_stream", "watch_files"]
