"""Writers for text records, micro-batch output and keyed tables."""
