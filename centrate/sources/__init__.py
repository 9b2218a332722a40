"""Readers for the archive, the CSV export, the message broker and saved models."""
