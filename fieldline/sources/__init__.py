"""Reading the stored tables and the landed service responses."""
