"""Reports for finance, sales managers and reps."""
