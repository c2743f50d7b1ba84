"""Readers for the raw tables, landed files, JSON payloads and HTML documents."""
