"""Column expressions shared by every plan: keys, UTC calendar parts, flags."""
