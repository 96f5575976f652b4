"""Readers and writers for the factory tables."""
