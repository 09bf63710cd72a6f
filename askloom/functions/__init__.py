"""Native column expressions, evaluated entirely in the JVM.

Building a large expression takes many Py4J calls, so frequently used expressions are cached.
"""
