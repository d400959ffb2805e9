"""Column expressions for the domain concepts shared by all jobs. All run inside the JVM."""
