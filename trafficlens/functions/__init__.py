"""Column expressions: periods, title cleaning, stemming, tokens and term features."""
