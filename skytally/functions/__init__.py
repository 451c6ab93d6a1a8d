"""Column expressions: missing values, time, geometry and the JSON envelope."""
