"""Table-level operators: masking, salts, constraints, change data capture and graph algorithms."""
