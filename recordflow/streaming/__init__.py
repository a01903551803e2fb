"""Structured Streaming forms of the change-feed and event-log jobs."""
