"""Readers and writers: declared table schemas, text, CSV, JSON documents, comma-separated
files with comment lines, JDBC ranges, and the re-runnable append-only event table."""
