"""Operators of the graph build."""
