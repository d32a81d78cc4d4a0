"""Column expressions that clean, parse and classify raw values. All of them run in the JVM."""
