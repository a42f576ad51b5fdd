"""Structured Streaming: load landed lines continuously into the store."""

from playledger.streaming.stream_load import load_stream

__all__ = ["load_stream"]
