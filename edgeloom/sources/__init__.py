"""Readers and writers for input tables, edge files and versioned tables."""
