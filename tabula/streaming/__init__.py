"""Structured Streaming jobs: running word counts over a corpus folder, and streamed product requests.

Sinks are appended per micro-batch with ``foreachBatch``; a commit log makes every batch's output
count once, even when a batch is replayed after a failure or restart.
"""
