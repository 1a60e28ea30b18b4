"""Readers for the input tables, the raw rating log and the legacy line export."""
