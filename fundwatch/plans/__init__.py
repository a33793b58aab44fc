"""Jobs of ``(spark, root)`` over the extracts under ``root``, and the reports built from them."""
