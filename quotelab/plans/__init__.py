"""End-to-end batch jobs. Each takes its input and an output path, and publishes its tables there together."""
