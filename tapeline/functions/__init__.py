"""Column expressions for untrusted text. They use only built-in functions and return null on invalid input."""
