"""Data sources and sinks: extracts, relational databases and versioned zones."""
