"""DataFrame-to-DataFrame operators. None of them reads from or writes to a caller-supplied path."""
