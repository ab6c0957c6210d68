"""Column expressions.

Functions whose names end in ``_sql`` take and return Spark SQL strings. They build large
generated expressions, which are sent to the JVM in one call instead of one call per expression node.
"""
