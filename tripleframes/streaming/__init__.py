"""Streaming of the graph build."""
