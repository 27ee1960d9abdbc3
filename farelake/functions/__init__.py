"""Column expressions and SQL macros. All of them run inside the JVM."""
