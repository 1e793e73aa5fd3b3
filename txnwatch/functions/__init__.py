"""Column expressions for timestamps, money, CSV and JSON. All are evaluated in the JVM."""
