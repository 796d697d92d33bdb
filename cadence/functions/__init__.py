"""Column expressions: order-line revenue and days, tokens and character classes, prime factors."""
