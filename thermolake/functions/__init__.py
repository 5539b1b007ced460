"""Column expressions: text, message decoding, numbers, time and statistics."""
