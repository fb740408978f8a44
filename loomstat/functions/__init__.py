"""Column expressions shared by the operators: tokenizers and letter extraction."""
