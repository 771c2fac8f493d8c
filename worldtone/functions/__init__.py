"""Column expressions: text handling, typed field access, scoring and labels."""
