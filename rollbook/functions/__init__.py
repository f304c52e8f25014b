"""Column expressions shared by the jobs, using only built-in Spark functions.

Expressions generated for every declared column are built as SQL strings. Spark parses a string in
one Py4J call, whereas each ``Column`` operator needs a separate call.
"""
