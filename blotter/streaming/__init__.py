"""Structured Streaming jobs over the stream of published crime report versions."""
