"""Column expressions for report text, formatted values, periods and file names.

Every Column operation is a JVM call, and a streaming query rebuilds the same plan for each micro-batch.
The larger expressions therefore take column names and are cached.
"""
