"""Structured Streaming jobs: the behaviour fact kept current from the log
stream, live per-minute and per-hour metrics, and raw-message archiving."""
