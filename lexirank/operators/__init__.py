"""DataFrame -> DataFrame building blocks over built-in Spark expressions."""
