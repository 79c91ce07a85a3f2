"""Column expressions shared by the operators: text folding and stripping,
wildcard patterns, exact decimal rounding, stable jitter and dense numbering."""
