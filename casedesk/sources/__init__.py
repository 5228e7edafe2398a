"""Readers for the desk's input tables and storage for job output tables."""
