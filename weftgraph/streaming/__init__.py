"""Structured Streaming jobs: loading lines, applying change feeds, answering queries."""
