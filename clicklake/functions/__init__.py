"""Column-level building blocks: each returns a Spark ``Column`` built only
from ``pyspark.sql.functions`` built-ins, so it stays inside whole-stage
codegen and can be used in batch and streaming plans alike."""
