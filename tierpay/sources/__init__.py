"""Data sources and storage: input tables, ledgers and scratch space."""
