"""Detection rules and the column expressions that check their matches."""
