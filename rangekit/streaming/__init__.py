"""Structured Streaming jobs over the secondary layer as it is delivered, page by page."""
