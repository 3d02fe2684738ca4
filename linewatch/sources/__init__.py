"""Readers and writers for input tables, raw text, relational databases, result tables and exports."""
