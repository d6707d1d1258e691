"""Named analyses of the sales star.

Every analysis is a function ``name(spark, source, ...)`` returning a lazy
DataFrame, where ``source`` is the folder holding the three star tables or a
:class:`starlens.sources.Star` of DataFrames.
"""
