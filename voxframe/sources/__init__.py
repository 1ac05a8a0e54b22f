"""Readers for the landed tables: frame logs, reply logs, audio and recordings."""
