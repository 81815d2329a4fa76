"""Column expressions shared by the jobs. All are built-in Spark expressions
except the accent folding, which needs Unicode decomposition tables."""
