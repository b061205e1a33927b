"""Readers and writers for the three feeds."""
