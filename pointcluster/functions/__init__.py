"""Column expressions: JVM number parsing, ``(x,y)`` text, seeded hashes, distances."""
