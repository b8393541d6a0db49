"""Column expressions used across plans; all run inside the JVM."""
