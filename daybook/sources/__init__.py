"""Readers for the input tables and the three customer feeds: HTTP API, database and files."""
