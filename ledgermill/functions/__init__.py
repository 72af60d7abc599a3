"""Column expressions. All are native Spark except the Arrow-batched parsers in `replies`, `markup` and `names`."""
