"""Decision formulas that turn forecast tables into plans."""
