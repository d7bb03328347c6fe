"""Column functions that return Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.

SQL strings are easy to compose and reach the JVM in one call, whereas a ``Column`` tree needs
several calls per operator. On tables with hundreds of columns, that adds seconds of planning time.
"""
