"""Column functions: rule predicates, scoring, message text and formatting."""
