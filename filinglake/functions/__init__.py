"""Column expressions. Arguments are columns, column names or SQL expressions."""
