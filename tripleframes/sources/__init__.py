"""Sources of the graph build."""
