"""Structured Streaming jobs: file streams, sinks, and change feeds applied per micro-batch."""
