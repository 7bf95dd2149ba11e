"""Continuous versions of the change-feed, partner-feed and incremental-extraction jobs.

Structured Streaming queries read landing folders as file streams and keep their progress in a
checkpoint, so a stopped query resumes where it left off.  Writes are idempotent per micro-batch
(each batch replaces its own folder), which turns the at-least-once replay of a restarted batch
into exactly-once results.  ``incremental`` polls a table by an update-time watermark that is
committed only after the batch's rows are written.
"""
