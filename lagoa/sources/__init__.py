"""Readers and writers for archives, landing files, input datasets and stored tables."""
