"""Row-level expressions for parsing raw strings, hashing rows and rounding measures exactly."""
