"""Operators that prepare documents, web pages and conversations for training language models."""
