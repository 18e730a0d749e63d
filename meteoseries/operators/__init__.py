"""DataFrame-to-DataFrame transformations, independent of tables and storage paths.

Most are lazy. Those that size a lookup, detect skewed hours or fit a model trigger Spark jobs eagerly.
"""
