"""Row-level expressions built from Spark's built-in functions.

These helpers take and return Spark SQL strings for use in `selectExpr`, `where` and `expr`. An
expression with hundreds of terms then needs one JVM call, whereas a `Column` tree needs one per term.
"""
