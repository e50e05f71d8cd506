"""Domain-agnostic operators: windows, sequences, joins, bitmaps and graphs."""
