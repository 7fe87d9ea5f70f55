"""Readers for the platform's inputs: table folders, staged CSV files and topics."""
