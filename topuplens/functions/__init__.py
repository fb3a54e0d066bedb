"""Column expressions: JSON fields, money, compact times, buckets, rates and dimension tokens.

Each function returns a native Spark ``Column`` so it runs inside whole-stage
code generation; none of them is a Python UDF.
"""
