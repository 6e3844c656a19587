"""Scheduled incremental jobs. All except the upload catch-up job use Structured Streaming.

Each job reads a landing folder. A run processes the new files in bounded batches and then stops.
Restarting after a failure neither loses nor duplicates data.
"""
