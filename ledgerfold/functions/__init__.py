"""Column expressions: keys, predicates, date windows, slices, record formats and cleansing."""
