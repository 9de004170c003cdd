"""Column expressions for amounts, dates, ids and horizons. All are evaluated natively in the JVM."""
