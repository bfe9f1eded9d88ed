"""Data sources: relational databases, text files, streams and generated seed data."""
