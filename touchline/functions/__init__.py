"""Column expressions for seasons, scores, odds, names and CSV text. All of them run inside the JVM."""
