"""Incremental versions of the monthly counts, skill demand, repeated-link detection and
the best-paid postings, as Structured Streaming jobs with checkpoints and file sinks."""
