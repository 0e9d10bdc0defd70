"""Data sources: stored feeds, text files, Kafka, and stored feeds replayed as streams."""
