"""Column expression helpers. All of them are evaluated in the JVM."""
