"""Column expressions: every function takes and returns a ``Column`` and stays JVM-side."""
