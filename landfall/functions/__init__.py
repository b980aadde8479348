"""Column expressions shared by the jobs. All of them are native Spark expressions."""
