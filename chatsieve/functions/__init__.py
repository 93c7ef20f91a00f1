"""Column expressions: text masking, payload validation, block keys and timestamp arithmetic."""
