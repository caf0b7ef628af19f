"""Column expressions shared by the operators: exact decimals, calendar months, pay tiers."""
