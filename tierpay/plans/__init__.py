"""The calculation pipeline built from the operators, and the queries that return its results."""
