"""Structured Streaming jobs and the replay-safe versioned table store they write to."""
