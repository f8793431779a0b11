"""Graph operators and algorithms that take and return DataFrames."""
