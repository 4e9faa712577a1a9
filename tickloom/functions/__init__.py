"""Column expressions and per-ticker kernels for technical indicators."""
