"""Row-level rules, defined once as Spark SQL expressions.

Each rule takes column names or SQL expressions and returns a SQL string. The same string is used
in ``select``, ``where`` and ``agg`` in the DataFrame API and as the body of the SQL function that
``catalog.register_rules`` creates, which keeps the two APIs consistent.
"""
