"""Column expressions. All of them run in the JVM and none modifies the session configuration."""
