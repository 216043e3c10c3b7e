"""Column expressions that run natively in the JVM, with no Python UDFs."""
