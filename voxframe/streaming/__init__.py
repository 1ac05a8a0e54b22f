"""Structured Streaming forms of the jobs: landing folders in, checkpointed state, closed rows out."""
