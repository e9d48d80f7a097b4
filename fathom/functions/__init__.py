"""Column expressions: parsing, binning, hashing, NaN handling and tokenising."""
