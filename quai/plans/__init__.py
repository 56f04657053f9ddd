"""One function per query: ``(spark, tables_root) -> DataFrame``.

Each function reads the landing tables under ``tables_root`` and returns
a lazy DataFrame; nothing is collected except the small scalars noted in
the docstrings.
"""
