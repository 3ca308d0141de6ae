"""Column expressions built from Spark built-ins; they run inside whole-stage codegen."""
