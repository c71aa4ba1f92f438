"""Column-expression helpers: names, types, literals, dates and partition keys.

Everything here builds ``pyspark.sql.Column`` expressions, so the work stays
inside the JVM and whole-stage code generation; none of it is a Python UDF.
"""
