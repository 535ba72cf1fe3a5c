"""A PySpark health insurance claims warehouse that loads landed CSV files into a star schema."""
