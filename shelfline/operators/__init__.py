"""Generic DataFrame operators not built into Spark, independent of shop and stock business logic."""
