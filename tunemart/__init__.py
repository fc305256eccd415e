"""A star-schema warehouse for a music streaming service, built and queried with PySpark."""
