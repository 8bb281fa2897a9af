"""Jobs: each reads named tables from a data folder and returns its result DataFrame."""
