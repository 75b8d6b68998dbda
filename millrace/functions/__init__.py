"""Builders for scalar expressions that are evaluated entirely in the JVM.

Each takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``F.expr``. A wide
projection then needs a single Py4J call, whereas the ``Column`` API makes several per operator.
``arrays`` is the exception: it converts between Arrow and NumPy inside tasks.
"""
