"""Column expressions: built-in Spark SQL functions only, so they stay inside
whole-stage code generation and work the same in batch and streaming plans."""
