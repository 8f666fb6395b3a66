"""Structured Streaming forms of the incremental jobs; each gives the same rows as its batch form."""

# Every batch has fixed costs (its jobs, the static tables, a commit of all stored state), so it takes many small files.
BATCH_BYTES = 1 << 30
