"""Models fitted to run and transaction data."""
