"""Readers for the response log, the export tree and the championship list."""
