"""Column expressions shared by the operators: text cleanup, JSON parsing,
numeric ids, landing keys and scoring rules."""
