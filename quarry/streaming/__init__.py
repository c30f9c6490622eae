"""Structured Streaming jobs over the weather-station feed: sliding-window statistics and
listings handed to a restart-safe sink, and exactly-once ingestion of decoded records."""
