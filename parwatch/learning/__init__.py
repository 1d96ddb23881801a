"""Models fitted to the price history."""
