"""Column expressions shared by the operators: instants, exact statistics,
lenient parsing and time buckets. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
