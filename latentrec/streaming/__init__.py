"""Incremental jobs: restartable play-log streams and idempotent rating merges."""
