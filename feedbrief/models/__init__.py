"""Distributed inference with summarization, translation and language models."""
