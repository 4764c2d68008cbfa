"""Data sources and sinks: exports, the snapshot store and scratch space."""
