"""Structured Streaming jobs over landing folders of transaction batches and listings.

Each job reads a folder of files as a stream, keeps its progress and state
in a checkpoint folder, and writes every micro-batch to its own folder of a
change-log table. A replayed micro-batch rewrites the same folder, so a
restart at any point neither loses nor repeats output.
"""
