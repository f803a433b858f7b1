"""Structured Streaming jobs that keep stored tables current as data arrives."""
