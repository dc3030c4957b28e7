"""Structured Streaming jobs: the producer, the consumer and the live views of the topic."""
