"""Structured Streaming jobs: file sources and restartable sinks (runner),
hashtag windows (hashtags), access-log streams (logs) and quote ingest
(quotes)."""
