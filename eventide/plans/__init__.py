"""Jobs and reports composed from the operators, one module per data domain.

Every public function ``name(spark, data_dir)`` reads the tables it needs
from ``data_dir`` and returns the result as a DataFrame, leaving execution
to the caller.
"""
