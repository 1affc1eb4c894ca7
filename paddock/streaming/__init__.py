"""Structured Streaming jobs over dated delivery folders."""
