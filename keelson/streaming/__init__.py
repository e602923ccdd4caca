"""Structured Streaming over landing trip files: the landing stream,
exactly-once micro-batch sinks and the streaming jobs."""
