"""Column expressions for money, time, text, and Avro and JSON serialization."""
