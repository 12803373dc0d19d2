"""Building blocks of a training-text pipeline: rules, classifiers, deduplication, mixing, encoding.

Each module holds one operator over DataFrames. ``queries`` applies them to a folder of tables.
"""
