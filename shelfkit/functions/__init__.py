"""Column expressions: document decoding, string measures, name folding."""
