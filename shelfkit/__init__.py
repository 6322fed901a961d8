"""shelfkit: change capture and normalization of a book catalog on Spark.

The library turns schemaless product documents (a change feed and an export of
the collection) into a flat typed staging table, and splits that table into
four dimensions, a book entity table and a book-author bridge with integer
surrogate keys.  Loads are incremental: only keys the targets do not hold yet
are appended.  Everything is expressed with the DataFrame API so that Catalyst
plans the joins, aggregations and shuffles.
"""

__version__ = "0.1.0"
