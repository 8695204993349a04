"""Structured Streaming consumers. Each takes a stream and an output directory, and resumes from its checkpoint."""
