"""Readers for the fact store, input lines, the message topic and requests."""
