"""Order and affiliate analytics for marketplace shops, built on PySpark.

``sources`` handles I/O, ``functions`` and ``operators`` provide reusable transformations, ``plans``
defines the loads and the data mart, and ``analytics``, ``models`` and ``streaming`` build on those.
"""

__version__ = "0.1.0"
