"""DataFrame-to-DataFrame transformations, independent of source folders and stored tables.

Most are lazy. Those that measure skew, iterate, fit a model or materialise an intermediate result run jobs eagerly.
"""
