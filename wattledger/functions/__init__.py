"""Column expressions for timestamps, time-of-use bands, request URLs and vectors."""
