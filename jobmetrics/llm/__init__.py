"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames; :mod:`jobmetrics.llm.queries` applies each to a data
directory. Nothing else in the library depends on this package.
"""

from jobmetrics.sources.workspace import ship_module_to_executors

ship_module_to_executors(__name__)
