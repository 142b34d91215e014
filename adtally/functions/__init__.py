"""Column expressions shared by every job. All of them run in the JVM."""
