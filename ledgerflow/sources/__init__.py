"""Readers and parsers for the captured inputs and stored tables."""
