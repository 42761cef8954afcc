"""Column expressions. All of them use Spark's built-in functions and run in the JVM."""
