"""Column expressions for text parsing, arithmetic, dates and clinical rules."""
