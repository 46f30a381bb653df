"""I/O for input tables, CSV imports and exports, persisted state and scratch storage."""
