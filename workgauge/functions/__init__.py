"""Column expressions shared by the operators. Nothing here reads data or starts a job."""
