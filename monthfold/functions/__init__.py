"""Column expressions over dates, slot arrays, day masks and day strings."""
