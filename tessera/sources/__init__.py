"""Readers for the line formats the jobs consume, the text sinks they write, and table loading."""
