"""Models fitted to the quotes. Spark aggregates rows into bounded-size statistics, and the solvers use only those."""
