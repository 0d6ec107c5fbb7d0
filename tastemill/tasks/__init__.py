"""Linear algebra routines that run inside a Spark task on a size-bounded block of Arrow data."""
