"""Column helpers and reusable plan fragments."""
