"""Readers and writers for input tables, stored tables, databases, SQL files and delimited files."""
