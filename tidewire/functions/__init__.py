"""Column expressions shared by operators: text cleaning, JSON decoding and ids."""
