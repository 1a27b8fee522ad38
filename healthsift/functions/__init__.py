"""Column expressions used by the extractors.

Every function here takes and returns ``Column`` objects built from Spark's
own functions, so extraction stays inside the JVM and needs no Python UDF.
"""
