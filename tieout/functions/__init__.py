"""Column expressions for money, dates, text, scores and display. All of them run in the JVM."""
