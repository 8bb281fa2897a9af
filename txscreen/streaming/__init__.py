"""Structured Streaming: the continuous screen, velocity state and live reports."""
