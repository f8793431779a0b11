"""Column expressions for line parsing, tokenization, hostnames, UTC times and rank arithmetic."""
