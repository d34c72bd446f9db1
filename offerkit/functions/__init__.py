"""Column-level functions: JSON decoding, id cleaning, offer texts and store values."""
