"""Column rules: parsing trade text, quote currency, UTC day, interval start, labels."""
