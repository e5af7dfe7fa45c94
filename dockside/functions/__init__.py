"""Row-level business rules as Spark SQL expressions for `selectExpr`, `where` and `F.expr`.

They are strings rather than Column objects so that analysts can read and reuse them in their
own SQL, and so that a wide projection takes one JVM call instead of hundreds.
"""
