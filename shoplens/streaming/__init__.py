"""Incremental jobs: batch merges into stored state and Structured Streaming queries."""
