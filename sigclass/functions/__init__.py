"""Column expressions: signal repair, strict reading of numbers written as
text, the seeded split hash, and the fence that keeps costly columns out of
pushed-down filters."""
