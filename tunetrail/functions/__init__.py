"""Column expressions for play timestamps, track fields, delimited lists, JSON bodies and scores."""
