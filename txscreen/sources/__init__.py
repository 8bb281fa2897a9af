"""Readers of transaction topics and tables, and writers of the result sinks."""
