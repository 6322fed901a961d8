"""Building blocks over DataFrames: keys, checks, normalization, loads, change capture."""
