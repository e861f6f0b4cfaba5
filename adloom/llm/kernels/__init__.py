"""Vectorized kernels that process a bounded batch of rows within a single task."""
