"""NumPy kernels used by the operators. Each processes one size-limited block of data."""
