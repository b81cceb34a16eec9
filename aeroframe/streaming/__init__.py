"""Structured Streaming jobs over the live feed and landing folders of raw files.

Every job checkpoints its progress, writes each micro-batch idempotently
(a batch run again after a failure leaves the same stored tables), and reads
its final tables back as ordinary DataFrames.
"""
