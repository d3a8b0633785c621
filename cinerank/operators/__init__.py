"""Table-level operators, grouped by pipeline stage."""
