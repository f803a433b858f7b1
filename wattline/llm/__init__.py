"""Operators that prepare text, chat and embedding data for training language models."""
