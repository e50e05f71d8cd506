"""The analyses as Structured Streaming jobs that can be stopped, resumed and finalized."""
