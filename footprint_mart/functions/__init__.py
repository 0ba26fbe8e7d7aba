"""Column expressions for strict parsing and arithmetic, shared by loads and reports."""
