"""Plans of the graph build."""
