"""Parsers for raw inputs, and readers and writers for all data that jobs persist."""
