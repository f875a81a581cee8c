"""Query plans: each function takes ``(spark, root)`` — a session and the
folder holding the stored tables — and returns a lazy DataFrame."""
