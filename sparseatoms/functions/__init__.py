"""SQL expression builders that use only built-in Spark functions.

Builders take and return SQL strings, such as column names. Strings compose easily, even inside
lambdas, and reach the JVM in a single call, which matters in jobs that build hundreds of plans.
"""
