"""Typed table readers and sinks."""
