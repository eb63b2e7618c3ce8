"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a function of
``(spark, base_dir)`` that runs it over a whole table. Nothing outside this
package imports it.
"""
