"""Structured Streaming jobs over post exports arriving as files."""
