"""Column expressions: text rendering, exact arithmetic and business rules."""
