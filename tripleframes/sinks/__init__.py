"""Sinks of the graph build."""
