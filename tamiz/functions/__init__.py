"""Column expressions for text normalisation, logit arithmetic and seeded random values."""
