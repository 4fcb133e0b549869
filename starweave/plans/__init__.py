"""Query plan building blocks that handle data skew and tolerate executor loss."""
