"""Structured Streaming versions of the trip loads.

Monthly files landing in a folder are read as a file stream.  Every query
keeps a checkpoint, and each write is idempotent per micro-batch, so a
stopped query restarts where it left off without losing or repeating rows.
"""
